"""Named queries on homes for sale, how fast they sell, and the mortgage rates their buyers met.

Each function takes a session and the folder holding the property tables and
returns a DataFrame, as in ``homestat.plans.market_queries``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homestat.operators import rates, supply
from homestat.plans import stages


def contract_date_rates(spark: SparkSession, root: str) -> DataFrame:
    """Each engineered sale with the weekly rate in force when its buyer signed and when it closed."""
    daily = rates.rates_in_force(stages.rate_series(spark, root))
    sales = rates.attach_rate_in_force(stages.engineer_sales(spark, root), daily, "PurchaseContractDate", "rate_at_contract", "contract_rate_date")
    sales = rates.attach_rate_in_force(sales, daily, "CloseDate", "rate_at_close")
    return sales.select("ListingKey", "extract_month", "PurchaseContractDate", "CloseDate", "contract_rate_date", "rate_at_contract",
                        "rate_at_close", (F.col("rate_at_close") - F.col("rate_at_contract")).alias("rate_change"))


def county_housing_supply(spark: SparkSession, root: str, last_month: str = "2026-06") -> DataFrame:
    """Homes for sale in each county at each month's end, and how many months they would last."""
    needed = ["ListingKey", "extract_month", "MlsStatus", "CountyOrParish", "ListingContractDate", *supply.LEAVING_DATES]
    records = stages.enrich_listings(spark, root).select(*needed).unionByName(stages.enrich_sales(spark, root).select(*needed))
    return supply.monthly_supply(supply.time_on_market(records), stages.engineer_sales(spark, root), last_month)


def time_to_sale_curve(spark: SparkSession, root: str, last_day: dt.date = dt.date(2026, 6, 30)) -> DataFrame:
    """Share of each county's listed homes still unsold after any number of days."""
    closed = stages.enrich_sales(spark, root).where(F.col("MlsStatus") == "Closed")
    return supply.unsold_share(stages.enrich_listings(spark, root), closed, last_day)
