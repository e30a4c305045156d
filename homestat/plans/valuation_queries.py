"""Named queries that put a price on homes.

Each function takes a session and the folder holding the property tables and
returns a DataFrame, as in ``homestat.plans.market_queries``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homestat.operators import comparables, hot_spots, outliers, price_model, price_summaries, quality, standard_home, turning_points
from homestat.operators.spatial import area_monthly_price
from homestat.plans import stages
from homestat.session import new_job_dir
from homestat.sources.stage import saved

KEY = ["ListingKey", "extract_month"]


def comparable_sales(spark: SparkSession, root: str) -> DataFrame:
    """Every active listing priced from the five nearest sales of the year before, with their keys."""
    flagged = quality.add_quality_flags(stages.enrich_listings(spark, root))
    active = flagged.where((F.col("MlsStatus") == "Active") & F.col("ListingContractDate").isNotNull() & ~F.col("any_flag"))
    active = active.select(*KEY, "ListingContractDate", "Latitude", "Longitude", "LivingArea")
    return comparables.price_by_comparables(active, stages.engineer_sales(spark, root)).select(
        *KEY, "comparable_keys", "comparable_price_per_sqft", "estimated_price")


def sale_price_model(spark: SparkSession, root: str, cut_off: dt.date = dt.date(2026, 1, 1)) -> DataFrame:
    """Learn prices from the sales before ``cut_off``, store the model and its errors, and estimate the sales from then on.

    ``PipelineModel.load`` on the stored ``model`` folder estimates further
    sales without learning again.
    """
    out = new_job_dir(spark, "sale-prices")
    sales = stages.engineer_sales(spark, root).dropna(subset=["ClosePrice", "CloseDate"]).select(
        *KEY, "CloseDate", "ClosePrice", "LivingArea", "BedroomsTotal", "BathroomsTotalInteger", "CountyOrParish", "City", "Latitude", "Longitude",
        "Price_Per_SqFt")
    past = saved(sales.where(F.col("CloseDate") < F.lit(cut_off)), f"{out}/learned_sales")
    price_model.fit_price_model(past).write().save(f"{out}/model")
    later = sales.where(F.col("CloseDate") >= F.lit(cut_off)).drop("Price_Per_SqFt")
    estimates = saved(price_model.estimate_prices(later, PipelineModel.load(f"{out}/model")), f"{out}/estimated_sales")
    median = outliers.column_medians(past.select("Price_Per_SqFt"), ["Price_Per_SqFt"]).first()["median"]
    saved(price_model.estimate_errors(estimates, median), f"{out}/reports/price_model_errors")
    return estimates.select(*KEY, "CloseDate", "ClosePrice", "predicted_price")


def standard_home_price(spark: SparkSession, root: str) -> DataFrame:
    """What one and the same standard home would cost in each county and month."""
    return standard_home.standard_home_prices(stages.engineer_sales(spark, root))


def price_hot_spots(spark: SparkSession, root: str) -> DataFrame:
    """Squares of the map where homes, judged with the squares around, sell for markedly more or less than elsewhere."""
    cells = saved(hot_spots.price_cells(stages.engineer_sales(spark, root)), f"{new_job_dir(spark, 'price-map')}/cells")
    return hot_spots.find_hot_spots(cells)


def rolling_median_price(spark: SparkSession, root: str, months: int = 12) -> DataFrame:
    """Store a price summary per county and month; return each county's median price over twelve months from the summaries alone."""
    path = f"{new_job_dir(spark, 'price-summaries')}/months"
    price_summaries.store_summaries(price_summaries.summarize_months(stages.engineer_sales(spark, root)), path)
    return price_summaries.rolling_medians(price_summaries.read_summaries(spark, path), months)


def price_turning_points(spark: SparkSession, root: str) -> DataFrame:
    """Stretches of steady price per square foot in each county, and how far the price moved between them."""
    return turning_points.price_stretches(area_monthly_price(stages.engineer_sales(spark, root), "CountyOrParish"), "CountyOrParish")
