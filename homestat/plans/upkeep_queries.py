"""Named queries that keep the sales data whole and current: resales, repairs, field checks and monthly updates.

Each function takes a session and the folder holding the property tables and
returns a DataFrame, as in ``homestat.plans.market_queries``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homestat.operators import fill, quality, repairs, resales
from homestat.plans import market_store, stages
from homestat.schema import EXTRACT_MONTH
from homestat.session import new_job_dir
from homestat.sources.stage import saved
from homestat.sources.tables import read_table


def home_resales(spark: SparkSession, root: str) -> DataFrame:
    """Price gain of each home that sold before, against its latest earlier sale."""
    return resales.resales(stages.engineer_sales(spark, root))


def repair_coordinates(spark: SparkSession, root: str) -> DataFrame:
    """Write clean and recovered sales as one table, whose ``repair`` marks the recovered; return every sale reviewed.

    The reviewed sales are those that cleaning drops only for their coordinates.
    """
    out = new_job_dir(spark, "repaired-sales")
    flagged = quality.add_quality_flags(stages.enrich_sales(spark, root), with_any=False)
    reviewed = saved(repairs.repair_coordinates(flagged), f"{out}/reviewed_sales")
    clean = quality.keep_clean(flagged).withColumn("repair", F.lit(None).cast("string"))
    saved(clean.unionByName(reviewed.where(F.col("repair") != repairs.NONE)), f"{out}/clean_and_repaired_sales")
    return reviewed.select("ListingKey", "extract_month", "PostalCode", "Latitude", "Longitude", "repair")


def field_fill_report(spark: SparkSession, root: str) -> DataFrame:
    """How well every field of both histories is filled each month, so that a field the feed stops sending shows."""
    sold, listing = [fill.field_fill(read_table(spark, root, f"{kind}_records")).select(F.lit(kind).alias("history"), "*")
                     for kind in ("sold", "listing")]
    return sold.unionByName(listing).select("history", EXTRACT_MONTH, "field", "records", "filled", "filled_percent", "change_points")


def monthly_market_update(spark: SparkSession, root: str, month: str = "2026-02") -> DataFrame:
    """Bring stored sales tables up to date with one month's feed pages; return how county prices moved."""
    store, series = new_job_dir(spark, "market-store"), stages.rate_series(spark, root)
    market_store.build_store(read_table(spark, root, "sold_records"), series, store)
    prices = market_store.engineered_prices(spark, store)
    replaced = saved(prices.where(F.col(EXTRACT_MONTH) == F.lit(month)), f"{new_job_dir(spark, 'replaced-sales')}/prices")
    market_store.update_month(read_table(spark, root, "feed_pages"), series, store, month)
    return market_store.price_changes(market_store.engineered_prices(spark, store), replaced, month)
