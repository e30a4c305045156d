"""Homes on the market: how many stand for sale, and how long they take to sell.

Both work on one row per home and add up changes by month or day, so a home
that is listed for years costs no more than one listed for a day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from homestat.functions import month_key, safe_divide

LEAVING_DATES = ["PurchaseContractDate", "CloseDate", "ContractStatusChangeDate"]


def time_on_market(records: DataFrame) -> DataFrame:
    """One row per home that was ever for sale: ListingKey, CountyOrParish, entered and left (NULL while for sale).

    ``records`` are listing and sale rows together, repeats included. A home
    enters on its earliest listing date. It leaves on the earliest later date of
    any row that isn't active; without one it stays if any row is active and
    is dropped if none is. Its county is the one exported last.
    """
    active = F.col("MlsStatus") == "Active"
    homes = records.groupBy("ListingKey").agg(
        F.min("ListingContractDate").alias("entered"),
        F.max(F.coalesce(active, F.lit(False))).alias("active"),
        F.flatten(F.collect_set(F.when(~F.coalesce(active, F.lit(False)), F.array(*LEAVING_DATES)))).alias("dates"),
        F.collect_set(F.when(F.col("CountyOrParish").isNotNull(), F.struct("extract_month", "CountyOrParish"))).alias("counties"))
    last = F.array_max(F.transform("counties", lambda c: c["extract_month"]))
    county = F.array_min(F.transform(F.filter("counties", lambda c: c["extract_month"] == last), lambda c: c["CountyOrParish"]))
    left = F.array_min(F.filter("dates", lambda d: d >= F.col("entered")))
    return homes.select("ListingKey", county.alias("CountyOrParish"), "entered", left.alias("left"), "active").where(
        F.col("CountyOrParish").isNotNull() & F.col("entered").isNotNull() & (F.col("left").isNotNull() | F.col("active"))).drop("active")


def monthly_supply(homes: DataFrame, sales: DataFrame, last_month: str) -> DataFrame:
    """Per county and month: homes newly listed, homes for sale at the month's end, sales, and months the stock would last.

    ``homes`` comes from ``time_on_market``; ``sales`` has a YrMo. The stock is
    a running sum of homes entering and leaving, over one row per county and
    month. Months in which nothing was for sale, listed or sold have no row.
    """
    moves = homes.select("CountyOrParish", F.inline(F.array(
        F.struct(month_key("entered").alias("month"), F.lit(1).alias("came"), F.lit(1).alias("change")),
        F.struct(month_key("left").alias("month"), F.lit(0).alias("came"), F.lit(-1).alias("change")))))
    changes = moves.where(F.col("month") <= last_month).groupBy("CountyOrParish", "month").agg(
        F.sum("came").alias("new_listings"), F.sum("change").alias("change"))
    # Months without any change still have a stock.
    first_day: Column = F.to_date(F.concat(F.min("month"), F.lit("-01")))
    months = changes.groupBy("CountyOrParish").agg(first_day.alias("start")).select("CountyOrParish", F.explode(F.transform(
        F.sequence("start", F.to_date(F.lit(f"{last_month}-01")), F.expr("INTERVAL 1 MONTH")), month_key)).alias("month"))
    sold = (sales.where(F.col("CountyOrParish").isNotNull() & (F.col("YrMo") <= last_month))
            .groupBy("CountyOrParish", F.col("YrMo").alias("month")).agg(F.count_distinct("ListingKey").alias("sales")))
    upto = Window.partitionBy("CountyOrParish").orderBy("month")
    panel = (months.join(changes, ["CountyOrParish", "month"], "left").withColumn("homes_for_sale", F.sum(F.coalesce("change", F.lit(0))).over(upto))
             .join(sold, ["CountyOrParish", "month"], "full"))
    counts = ["new_listings", "homes_for_sale", "sales"]
    panel = panel.select("CountyOrParish", "month", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts])
    return panel.where(" + ".join(counts) + " > 0").withColumn(
        "months_of_supply", safe_divide(F.col("homes_for_sale").cast("double"), F.col("sales")))


def unsold_share(listings: DataFrame, closed: DataFrame, last_day: dt.date) -> DataFrame:
    """Share of each county's homes still unsold after any number of days.

    Homes not yet sold count for as long as they were followed, until
    ``last_day``, and drop out after that: after each number of days with a
    sale, the share shrinks by the part of the homes still followed that sold.
    Each ListingKey of ``listings`` counts once, as exported last. ``closed``
    holds the closed sales. Returns CountyOrParish, days, followed, sold and
    unsold_share, one row for each number of days after which a home sold.
    """
    latest = F.struct("extract_month", "ListingContractDate")
    known = listings.dropna(subset=["ListingContractDate", "CountyOrParish"])
    per_county = known.groupBy("ListingKey", "CountyOrParish").agg(F.max(latest).alias("latest"))
    # The greatest of all, and of equal ones the first county.
    homes = per_county.groupBy("ListingKey").agg(F.max("latest").alias("latest"), F.collect_set(F.struct("latest", "CountyOrParish")).alias("all"))
    county = F.array_min(F.transform(F.filter("all", lambda x: x["latest"] == F.col("latest")), lambda x: x["CountyOrParish"]))
    homes = homes.select("ListingKey", county.alias("CountyOrParish"), F.col("latest.ListingContractDate").alias("listed")) \
        .where(F.col("listed") <= F.lit(last_day))
    closes = closed.where(F.col("CloseDate") <= F.lit(last_day)).groupBy("ListingKey").agg(F.collect_set("CloseDate").alias("closes"))
    close = F.array_min(F.filter("closes", lambda d: d >= F.col("listed")))
    days = homes.join(closes, "ListingKey", "left").select(
        "CountyOrParish", close.isNotNull().alias("is_sold"), F.datediff(F.coalesce(close, F.lit(last_day)), "listed").alias("days"))
    counts = days.groupBy("CountyOrParish", "days").agg(F.count(F.lit(1)).alias("homes"), F.count_if("is_sold").alias("sold"))
    by_county = Window.partitionBy("CountyOrParish")
    followed = counts.withColumn("followed", F.sum("homes").over(by_county.orderBy(F.desc("days")))).where("sold > 0")
    share = F.product(1 - F.col("sold") / F.col("followed")).over(by_county.orderBy("days").rowsBetween(Window.unboundedPreceding, 0))
    return followed.select("CountyOrParish", "days", "followed", "sold", share.alias("unsold_share"))
