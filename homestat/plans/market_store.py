"""The sales analysis kept as stored tables, brought up to date one export month at a time.

A store folder holds ``history``, ``cleaned`` and ``engineered``, each with one
partition per export month, and under ``exports`` the months exported from feed
pages with the pages they skipped. An update replaces the partitions of its
month and touches no other, so running it again gives the same tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homestat.operators.metrics import engineer
from homestat.plans import stages
from homestat.schema import EXTRACT_MONTH, SOLD_FIELDS
from homestat.sources import exports, history_store
from homestat.sources.history import type_history
from homestat.sources.stage import write_dataset


def _store(df: DataFrame, path: str) -> DataFrame:
    write_dataset(df.hint("rebalance", EXTRACT_MONTH), path, "parquet", partition_by=[EXTRACT_MONTH])
    return df.sparkSession.read.schema(df.schema).parquet(path)


def build_store(history: DataFrame, rates: DataFrame, path: str) -> None:
    """Store a sold history with its cleaned and engineered sales under ``path``."""
    history_store.store_history(history.hint("rebalance", EXTRACT_MONTH), f"{path}/history")
    cleaned = _store(stages.clean(stages.enrich(type_history(history, SOLD_FIELDS), rates, "CloseDate")), f"{path}/cleaned")
    _store(engineer(cleaned), f"{path}/engineered")


def _replace_month(rows: DataFrame, path: str, month: str) -> DataFrame:
    target = f"{path}/{EXTRACT_MONTH}={month}"
    write_dataset(rows.drop(EXTRACT_MONTH), target, "parquet")
    return rows.sparkSession.read.schema(rows.schema).option("basePath", path).parquet(target)


def update_month(pages: DataFrame, rates: DataFrame, path: str, month: str) -> DataFrame:
    """Replace ``month`` in all tables of the store at ``path`` by what its feed pages hold; return the skipped pages.

    Only the month's own sales are cleaned and engineered again.
    """
    spark = pages.sparkSession
    report = exports.export_month(spark, pages, exports.SOLD, month, f"{path}/exports", "parquet")
    fresh = exports.read_export(spark, f"{path}/exports", exports.SOLD, "parquet").where(F.col(EXTRACT_MONTH) == F.lit(month))
    history_store.refresh_month(spark, f"{path}/history", fresh.drop(EXTRACT_MONTH), month)
    cleaned = _replace_month(stages.clean(stages.enrich(fresh, rates, "CloseDate")), f"{path}/cleaned", month)
    _replace_month(engineer(cleaned), f"{path}/engineered", month)
    return report.skipped


PRICE_COLUMNS = ["CountyOrParish", "YrMo", "Price_Per_SqFt"]


def engineered_prices(spark: SparkSession, path: str) -> DataFrame:
    """County, close month and price per square foot of the store's engineered sales, with their export month."""
    schema = f"CountyOrParish string, YrMo string, Price_Per_SqFt double, {EXTRACT_MONTH} string"
    return spark.read.schema(schema).parquet(f"{path}/engineered")


def price_changes(current: DataFrame, replaced: DataFrame, month: str) -> DataFrame:
    """Sales and mean price per square foot of each county and close month, before and after an update of ``month``.

    ``current`` holds the prices as they are and ``replaced`` those the update
    took away. Rows of other export months count on both sides, so they are
    read once.
    """
    both = current.select(*PRICE_COLUMNS, (F.col(EXTRACT_MONTH) != F.lit(month)).alias("before"), F.lit(True).alias("after")) \
        .unionByName(replaced.select(*PRICE_COLUMNS, F.lit(True).alias("before"), F.lit(False).alias("after")))
    sides = ["before", "after"]
    return both.dropna(subset=["CountyOrParish", "YrMo"]).groupBy("CountyOrParish", "YrMo").agg(
        *[F.count_if(side).alias(f"sales_{side}") for side in sides],
        *[F.avg(F.when(F.col(side), F.col("Price_Per_SqFt"))).alias(f"Price_Per_SqFt_{side}") for side in sides])
