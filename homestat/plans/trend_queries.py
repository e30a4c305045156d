"""Named queries on how prices, payments, offices and single sales develop.

Each function takes a session and the folder holding the property tables and
returns a DataFrame, as in ``homestat.plans.market_queries``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from homestat.functions import safe_divide
from homestat.functions.parsing import parse_date_text, parse_plain_number
from homestat.operators import quality, rates
from homestat.plans import stages
from homestat.session import new_job_dir
from homestat.sources import feed
from homestat.sources.stage import saved
from homestat.sources.tables import read_table


def listing_quality_flags(spark: SparkSession, root: str) -> DataFrame:
    """Every enriched listing with its eight quality flags and ``any_flag``, for review beside the sales."""
    flagged = quality.add_quality_flags(stages.enrich_listings(spark, root))
    return flagged.select("ListingKey", "extract_month", *quality.QUALITY_FLAGS, "any_flag")


def county_quarter_trend(spark: SparkSession, root: str) -> DataFrame:
    """County price per square foot by quarter, and its change from exactly four quarters earlier.

    The window runs over one row per county and quarter, never over sales.
    """
    number = F.year("CloseDate") * 4 + F.quarter("CloseDate") - 1
    panel = (stages.engineer_sales(spark, root)
             .where(F.col("CountyOrParish").isNotNull() & F.col("CloseDate").isNotNull())
             .groupBy("CountyOrParish", number.alias("number"))
             .agg(F.count(F.lit(1)).alias("sales"), F.avg("Price_Per_SqFt").alias("Price_Per_SqFt")))
    year_ago = Window.partitionBy("CountyOrParish").orderBy("number").rangeBetween(-4, -4)
    panel = panel.withColumn("Price_Per_SqFt_Year_Ago", F.first("Price_Per_SqFt").over(year_ago))
    before = F.col("Price_Per_SqFt_Year_Ago")
    return panel.select(
        "CountyOrParish", F.format_string("%04d-Q%d", F.expr("number DIV 4"), F.col("number") % 4 + 1).alias("quarter"),
        "sales", "Price_Per_SqFt", "Price_Per_SqFt_Year_Ago",
        (safe_divide(F.col("Price_Per_SqFt") - before, before) * 100).alias("change_percent"))


# The usual home loan: its share of the price, and the number of monthly payments.
LOAN_SHARE = 0.8
LOAN_MONTHS = 360


def payment_per_dollar(yearly_percent: Column) -> Column:
    """Level monthly payment that repays a loan of one dollar at a yearly rate in percent."""
    r = yearly_percent / 1200
    return F.when(r == 0, F.lit(1 / LOAN_MONTHS)).otherwise(safe_divide(r, 1 - F.pow(1 + r, F.lit(-LOAN_MONTHS))))


def buyer_payment_trend(spark: SparkSession, root: str) -> DataFrame:
    """Mean monthly payment of each county's buyers, at the month's rate and at that of a year before.

    All sales of a month share its rate, so the mean payment is that of the
    mean price: one aggregation, then a join with one small row per month.
    """
    needed = ["CountyOrParish", "YrMo", "ClosePrice", "rate_30yr_fixed"]
    per_month = (stages.engineer_sales(spark, root).dropna(subset=needed).groupBy("CountyOrParish", "YrMo")
                 .agg(F.count(F.lit(1)).alias("sales"), (F.avg("ClosePrice") * LOAN_SHARE).alias("loan"),
                      F.max("rate_30yr_fixed").alias("rate")))
    next_year = F.date_format(F.add_months(F.to_date(F.concat("year_month", F.lit("-01"))), 12), "yyyy-MM")
    last_years = rates.monthly_rates(stages.rate_series(spark, root)) \
        .select(next_year.alias("YrMo"), F.col("rate_30yr_fixed").alias("last_years_rate"))
    return per_month.join(F.broadcast(last_years), "YrMo", "left").select(
        "CountyOrParish", "YrMo", "sales", (F.col("loan") * payment_per_dollar(F.col("rate"))).alias("monthly_payment"),
        (F.col("loan") * payment_per_dollar(F.col("last_years_rate"))).alias("payment_at_last_years_rate"))


def office_market_share(spark: SparkSession, root: str) -> DataFrame:
    """Brokerage offices of each county and year, ranked by the value of the sales they took part in.

    A sale counts once for its listing office and once for its buyer's office.
    Ranks and shares are taken over one row per office.
    """
    sides = F.array(F.struct(F.col("ListOfficeName").alias("office"), F.lit(True).alias("listing")),
                    F.struct(F.col("BuyerOfficeName").alias("office"), F.lit(False).alias("listing")))
    offices = (stages.engineer_sales(spark, root).dropna(subset=["CountyOrParish", "Year", "ClosePrice"])
               .select("CountyOrParish", "Year", "ClosePrice", F.inline(sides)).where(F.col("office").isNotNull())
               .groupBy("CountyOrParish", "Year", "office")
               .agg(F.count_if("listing").alias("listing_sides"), F.count_if(~F.col("listing")).alias("buyer_sides"),
                    F.sum("ClosePrice").alias("volume")))
    market = Window.partitionBy("CountyOrParish", "Year")
    return offices.withColumns({
        "share_percent": safe_divide(F.col("volume"), F.sum("volume").over(market)) * 100,
        "volume_rank": F.rank().over(market.orderBy(F.col("volume").desc()))})


def current_sold_records(spark: SparkSession, root: str) -> DataFrame:
    """Write the current version of every exported sale, with all its columns; return the versions' dates and prices.

    The latest export month wins, then the latest status change, close date
    and highest price. Versions are reduced before the shuffle, so a key
    exported very often is no heavier than any other.
    """
    sold = read_table(spark, root, "sold_records")
    changed, closed = parse_date_text("ContractStatusChangeDate"), parse_date_text("CloseDate")
    price = parse_plain_number("ClosePrice")
    current = sold.groupBy("ListingKey").agg(
        F.max_by(F.struct(*sold.columns), F.struct("extract_month", changed, closed, price)).alias("current"),
        F.count(F.lit(1)).alias("exported_rows"),
        F.coalesce(F.min(price) < F.max(price), F.lit(False)).alias("price_changed"))
    written = saved(current.select("current.*", "exported_rows", "price_changed"),
                    f"{new_job_dir(spark, 'current-sales')}/current_sold_records")
    return written.select("ListingKey", "extract_month", changed.alias("ContractStatusChangeDate"),
                          closed.alias("CloseDate"), price.alias("ClosePrice"), "exported_rows", "price_changed")


def export_completeness(spark: SparkSession, root: str) -> DataFrame:
    """Whether the stored pages of each month suffice for a full export: none unusable, none missing, the last one there."""
    pages = feed.parse_pages(feed.latest_fetches(read_table(spark, root, "feed_pages")))
    usable = F.col("reason").isNull()
    ends = usable & ~F.array_contains(F.json_object_keys("body"), "@odata.nextLink")
    months = (pages.select("query_kind", "extract_month", "page_no", usable.alias("usable"),
                           F.coalesce(ends, F.lit(False)).alias("ends"))
              .groupBy("query_kind", "extract_month")
              .agg(F.count(F.lit(1)).alias("pages"), F.count_if(~F.col("usable")).alias("unusable_pages"),
                   (F.max("page_no") + 1 - F.count_distinct("page_no")).alias("missing_pages"),
                   F.max(F.struct("page_no", "ends"))["ends"].alias("last_page_found")))
    return months.withColumn("complete", F.expr("unusable_pages = 0 AND missing_pages = 0 AND last_page_found"))
