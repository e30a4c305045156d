"""Derived market metrics, segment summaries and repeatable samples."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from homestat.functions import month_key, round2, safe_divide

SUMMARY_METRICS = ["ClosePrice", "Price_Per_SqFt", "Price_Ratio", "Listing_to_Contract_Days"]


def add_price_ratio(df: DataFrame) -> DataFrame:
    """``Price_Ratio``: close price over original list price; NULL for a zero list price."""
    return df.withColumn("Price_Ratio", safe_divide(F.col("ClosePrice"), F.col("OriginalListPrice")))


def add_price_per_sqft(df: DataFrame) -> DataFrame:
    """``Price_Per_SqFt``: close price over living area."""
    return df.withColumn("Price_Per_SqFt", safe_divide(F.col("ClosePrice"), F.col("LivingArea")))


def add_calendar(df: DataFrame) -> DataFrame:
    """``Year``, ``Month`` and ``YrMo`` (``yyyy-MM``) of the close date."""
    return df.withColumns({
        "Year": F.year("CloseDate"),
        "Month": F.month("CloseDate"),
        "YrMo": month_key("CloseDate"),
    })


def add_durations(df: DataFrame) -> DataFrame:
    """Days from listing to purchase contract and from contract to close, and ``Days on Market``."""
    return df.withColumns({
        "Days on Market": F.col("DaysOnMarket"),
        "Listing_to_Contract_Days": F.datediff("PurchaseContractDate", "ListingContractDate"),
        "Contract_to_Close_Days": F.datediff("CloseDate", "PurchaseContractDate"),
    })


def engineer(df: DataFrame) -> DataFrame:
    """All derived sale columns: ratio, price per square foot, calendar keys and durations."""
    return (df.transform(add_price_ratio).transform(add_price_per_sqft)
            .transform(add_durations).transform(add_calendar))


def segment_summary(df: DataFrame, by: str, metrics: list[str] = SUMMARY_METRICS) -> DataFrame:
    """Mean of each metric per non-null ``by`` value, rounded half to even at 2 places.

    Means skip missing values. The aggregation is partial on the map side,
    so a segment holding most of the rows costs no more than any other.
    """
    return (df.where(F.col(by).isNotNull())
            .groupBy(by)
            .agg(*[round2(F.avg(m)).alias(m) for m in metrics]))


def seeded_order_key(seed: int, *cols: str) -> Column:
    """MD5 hex digest of ``'<seed>:'`` followed by the columns joined with ``:``."""
    parts: list[Column] = [F.lit(f"{seed}:")]
    for i, c in enumerate(cols):
        if i:
            parts.append(F.lit(":"))
        parts.append(F.col(c).cast("string"))
    return F.md5(F.concat(*parts))


def sample_rows(df: DataFrame, keys: list[str], n: int = 5, seed: int = 42) -> DataFrame:
    """A repeatable sample of at most ``n`` rows: the first by a seeded hash of ``keys``.

    The result depends only on the rows, not on partitioning. Spark runs the
    ordered limit as a per-partition top-k followed by a merge, so no task
    ever holds more than ``n`` rows per partition.
    """
    return df.orderBy(seeded_order_key(seed, *keys), *keys).limit(n)


def preview(df: DataFrame, cols: list[str], order_by: list[str], n: int = 5) -> DataFrame:
    """The first ``n`` rows in ``order_by`` order, projected to ``cols``."""
    return df.orderBy(*order_by).limit(n).select(*cols)
