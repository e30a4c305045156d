"""Recent sales around a listing, found by a distance join over grid cells and years.

A cell is as wide as the search radius, so the sales within reach of a home lie
in its own cell or one of the eight around it, and those of the last year in two
year-long slots. The join is an ordinary one on cell and slot. It is made with small
cells first, and again with wider ones for the homes that need them.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from homestat.functions.geo import EARTH_RADIUS_MILES, haversine_miles
from homestat.operators.quality import STATE_LAT
from homestat.session import new_job_dir
from homestat.sources.stage import saved

MAX_MILES = 5.0
MAX_DAYS = 365
COMPARABLES = 5

# Parts of the greatest distance that the search widens to, one after the other.
SEARCH_STEPS = [1 / 64, 1 / 16, 1 / 4, 1]

# Listings that agree in these have the same comparable sales.
PLACE_AND_TIME = ["ListingKey", "ListingContractDate", "Latitude", "Longitude"]


def cell_degrees(miles: float, latitude: float) -> tuple[float, float]:
    """Latitude and longitude steps that no two points within ``miles`` of each other exceed, up to ``latitude``."""
    angle = miles / EARTH_RADIUS_MILES
    widest = 2 * math.asin(min(1.0, math.sin(angle / 2) / math.cos(math.radians(latitude))))
    return math.degrees(angle) * (1 + 1e-9), math.degrees(widest) * (1 + 1e-9)


def _slot(days: int, date: str) -> Column:
    return F.floor(F.unix_date(date) / days)


def _around(value: Column) -> Column:
    return F.explode(F.sequence(value - 1, value + 1))


def _with_other_rows(sales: DataFrame) -> DataFrame:
    """The different rows of every sale, each with the sale's ``others``, NULL for the many sales of one row."""
    row = F.struct(F.col("extract_month").alias("exported"), "Price_Per_SqFt", "CloseDate",
                   F.col("Latitude").alias("sale_lat"), F.col("Longitude").alias("sale_lon"))
    rows = sales.dropna(subset=["CloseDate", "Latitude", "Longitude", "Price_Per_SqFt"]) \
        .groupBy(F.col("ListingKey").alias("sale_key")).agg(F.collect_set(row).alias("rows"))
    return rows.select("sale_key", F.when(F.size("rows") > 1, F.col("rows")).alias("others"), F.explode("rows").alias("sale")) \
        .select("sale_key", "others", "sale.*")


def _nearest_within(asked: DataFrame, sold: DataFrame, reach: float, miles: float, days: int, n: int) -> DataFrame:
    """Up to ``n`` sales at most ``reach`` miles from each place in ``asked``, with their ``place`` in the order of distance."""
    lat, lon = cell_degrees(reach, STATE_LAT[1])
    homes = asked.withColumn("slot", F.explode(F.array(_slot(days, "ListingContractDate") - 1, _slot(days, "ListingContractDate")))) \
        .withColumn("row", _around(F.floor(F.col("Latitude") / lat))).withColumn("column", _around(F.floor(F.col("Longitude") / lon)))
    placed = sold.withColumns({"slot": _slot(days, "CloseDate"), "row": F.floor(F.col("sale_lat") / lat), "column": F.floor(F.col("sale_lon") / lon)})

    def in_time(closed: Column) -> Column:
        return F.datediff("ListingContractDate", closed).between(1, days)

    def distance(sale_lat: Column, sale_lon: Column) -> Column:
        return haversine_miles(F.col("Latitude"), F.col("Longitude"), sale_lat, sale_lon)

    def counts_before(other: Column) -> Column:
        away = distance(other["sale_lat"], other["sale_lon"])
        rank = F.struct(other["exported"], other["Price_Per_SqFt"], -away, other["CloseDate"], other["sale_lat"], other["sale_lon"])
        return in_time(other["CloseDate"]) & (away <= miles) & (
            rank > F.struct("exported", "Price_Per_SqFt", -F.col("distance"), "CloseDate", "sale_lat", "sale_lon"))

    near = homes.join(placed, ["row", "column", "slot"]).where((F.col("sale_key") != F.col("ListingKey")) & in_time(F.col("CloseDate"))) \
        .withColumn("distance", distance(F.col("sale_lat"), F.col("sale_lon"))).where(F.col("distance") <= reach) \
        .where(F.col("others").isNull() | ~F.exists("others", counts_before))
    nearest_first = Window.partitionBy(*PLACE_AND_TIME).orderBy("distance", "sale_key")
    return near.select(*PLACE_AND_TIME, "distance", "sale_key", "Price_Per_SqFt") \
        .withColumn("place", F.row_number().over(nearest_first)).where(F.col("place") <= n)


def nearest_sales(listings: DataFrame, sales: DataFrame, miles: float = MAX_MILES, days: int = MAX_DAYS, n: int = COMPARABLES) -> DataFrame:
    """The ``n`` nearest sales of other homes for each place and time in ``listings``.

    Sales count if they closed in the ``days`` days before the listing date, at
    most ``miles`` away. Of several rows of one sale that do, the one exported
    last counts, then the one of the highest price per square foot, then the
    nearest. Returns the columns PLACE_AND_TIME with comparable_keys, nearest
    first, and comparable_price_per_sqft, their mean. Listings without any such
    sale have no row. Both tables need valid coordinates.

    The search starts close by and widens only for listings that have fewer than
    ``n`` sales so far, so a dense city gives no more pairs than the country.
    """
    spark = listings.sparkSession
    out = new_job_dir(spark, "comparable-sales")
    asked = saved(listings.dropna(subset=PLACE_AND_TIME).select(*PLACE_AND_TIME).distinct(), f"{out}/asked")
    sold = saved(_with_other_rows(sales), f"{out}/sales")
    answers = []
    for i, part in enumerate(SEARCH_STEPS):
        found = _nearest_within(asked, sold, miles * part, miles, days, n).groupBy(*PLACE_AND_TIME).agg(
            F.array_sort(F.collect_list(F.struct("place", "sale_key")))["sale_key"].alias("comparable_keys"),
            F.avg("Price_Per_SqFt").alias("comparable_price_per_sqft"))
        if part < 1:
            found = saved(found.where(F.size("comparable_keys") == n), f"{out}/found-{i}")
            asked = saved(asked.join(found, PLACE_AND_TIME, "left_anti"), f"{out}/asked-{i}")
        answers.append(found)
    return reduce(DataFrame.unionByName, answers)


def price_by_comparables(listings: DataFrame, sales: DataFrame, miles: float = MAX_MILES, days: int = MAX_DAYS, n: int = COMPARABLES) -> DataFrame:
    """Every row of ``listings`` with its comparable sales and the price they suggest for its living area."""
    priced = listings.join(nearest_sales(listings, sales, miles, days, n), PLACE_AND_TIME, "left")
    return priced.withColumns({
        "comparable_keys": F.coalesce("comparable_keys", F.array().cast("array<string>")),
        "estimated_price": F.col("comparable_price_per_sqft") * F.col("LivingArea")})
