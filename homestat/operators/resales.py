"""Homes that sold more than once, so that price change is measured on the same homes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from homestat.functions import safe_divide


def home_key(address: Column | str) -> Column:
    """An address as one home's name: lower case, single spaces, none outside; NULL when nothing is left."""
    return F.nullif(F.trim(F.regexp_replace(F.lower(address), r"[ \t\r\n]+", " ")), F.lit(""))


def latest_exports(sales: DataFrame) -> DataFrame:
    """One row per ``ListingKey``: the latest export month, then the latest close date, highest price and first address.

    Each task drops all but the first row of a key before the shuffle.
    """
    order = Window.partitionBy("ListingKey").orderBy(
        F.col("extract_month").desc(), F.col("CloseDate").desc_nulls_last(), F.col("ClosePrice").desc_nulls_last(),
        F.col("UnparsedAddress").asc_nulls_last())
    return sales.withColumn("__place", F.row_number().over(order)).where("__place = 1").drop("__place")


def resales(sales: DataFrame) -> DataFrame:
    """Each sale of a home that sold before, beside the latest earlier sale, with the days and the gain between them.

    Sales of one home on one day are one sale listed twice, for which the first
    ``ListingKey`` stands. A sale without an address or close date is left out.
    The window sees at most one row per home and day, so an address that very
    many rows share stays small.
    """
    wanted = sales.select("ListingKey", "extract_month", "CloseDate", "ClosePrice", "UnparsedAddress")
    days = (latest_exports(wanted).withColumn("home", home_key("UnparsedAddress")).dropna(subset=["home", "CloseDate"])
            .groupBy("home", "CloseDate").agg(F.min(F.struct("ListingKey", "ClosePrice")).alias("sale")))
    by_day = Window.partitionBy("home").orderBy("CloseDate")
    pairs = days.select("CloseDate", "sale.*", F.lag(F.struct("CloseDate", "sale")).over(by_day).alias("before")) \
        .where(F.col("before").isNotNull())
    previous = F.col("before.sale.ClosePrice")
    return pairs.select(
        "ListingKey", "CloseDate", "ClosePrice", F.col("before.sale.ListingKey").alias("previous_key"),
        F.col("before.CloseDate").alias("previous_close_date"), previous.alias("previous_price"),
        F.date_diff("CloseDate", "before.CloseDate").alias("days_between"),
        (safe_divide(F.col("ClosePrice") - previous, previous) * 100).alias("gain_percent"))
