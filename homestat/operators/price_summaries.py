"""Stored price summaries per county and month that answer medians over any range of months.

A summary is a quantile sketch of fixed size. Sketches merge, so the median of
any months comes from their stored summaries, and a new month only adds its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homestat.session import finish_output, prepare_output

SKETCH_SIZE = 1000  # keeps ranks within 0.4 percent of all merged sales; up to this many sales are kept exactly


def summarize_months(sales: DataFrame, size: int = SKETCH_SIZE) -> DataFrame:
    """One row per CountyOrParish and YrMo of ``sales`` with the number of prices and their sketch."""
    return (sales.dropna(subset=["CountyOrParish", "YrMo", "ClosePrice"]).groupBy("CountyOrParish", "YrMo")
            .agg(F.count(F.lit(1)).alias("sales"), F.kll_sketch_agg_double("ClosePrice", F.lit(size)).alias("prices")))


def store_summaries(summaries: DataFrame, path: str) -> None:
    """Write summaries into the folder ``path``, replacing exactly the months they cover."""
    spark = summaries.sparkSession
    prepare_output(spark, path)
    summaries.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("YrMo").parquet(path)
    finish_output(spark, path)


def read_summaries(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema("CountyOrParish string, sales long, prices binary, YrMo string").parquet(path)


def range_medians(summaries: DataFrame, first: str, last: str) -> DataFrame:
    """Each county's number of sales and median price from month ``first`` to ``last``, both included."""
    inside = summaries.where(F.col("YrMo").between(first, last))
    return _medians(inside.groupBy("CountyOrParish"))


def rolling_medians(summaries: DataFrame, months: int = 12) -> DataFrame:
    """For every county and month with sales, their number and median price over that month and the ones before it, ``months`` in all."""
    start = F.to_date(F.concat("YrMo", F.lit("-01")))
    counted = summaries.withColumn("YrMo", F.explode(F.transform(
        F.sequence(F.lit(0), F.lit(months - 1)), lambda k: F.date_format(F.add_months(start, k), "yyyy-MM"))))
    present = summaries.select("CountyOrParish", "YrMo")
    return _medians(counted.join(present, ["CountyOrParish", "YrMo"], "left_semi").groupBy("CountyOrParish", "YrMo"))


def _medians(groups) -> DataFrame:
    merged = groups.agg(F.sum("sales").alias("sales"), F.kll_merge_agg_double("prices").alias("prices"))
    return merged.withColumn("median_price", F.kll_sketch_get_quantile_double("prices", F.lit(0.5))).drop("prices")
