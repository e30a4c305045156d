"""The analysis stages as DataFrame jobs.

enrich -> clean -> engineer form one lazy plan; the outlier screen and the
spatial features both start from the engineered sales.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from homestat import schema as S
from homestat.operators.filters import filter_property_type
from homestat.operators.metrics import engineer
from homestat.operators.outliers import OUTLIER_COLUMNS, drop_outliers, screen_outliers
from homestat.operators.quality import add_quality_flags, keep_clean
from homestat.operators.rates import attach_rates, monthly_rates
from homestat.operators.spatial import (LABEL, add_distance_to_coast, area_monthly_price, assign_micro_neighborhoods,
                                        attach_momentum, fit_micro_neighborhoods, price_momentum)
from homestat.session import new_job_dir
from homestat.sources.history import type_history
from homestat.sources.rates import read_rate_series
from homestat.sources.stage import saved
from homestat.sources.tables import read_table


def sold_history(spark: SparkSession, root: str) -> DataFrame:
    """The closed-sale export history with declared types."""
    return type_history(read_table(spark, root, "sold_records"), S.SOLD_FIELDS)


def listing_history(spark: SparkSession, root: str) -> DataFrame:
    """The new-listing export history with declared types."""
    return type_history(read_table(spark, root, "listing_records"), S.LISTING_FIELDS)


def rate_series(spark: SparkSession, root: str) -> DataFrame:
    """The weekly mortgage rate series as ``(date, rate_30yr_fixed)``."""
    return read_rate_series(read_table(spark, root, "mortgage_rates"))


def enrich(history: DataFrame, series: DataFrame, date_col: str, property_type: str = "Residential") -> DataFrame:
    """Residential rows with the mean mortgage rate of the month of ``date_col``."""
    return attach_rates(filter_property_type(history, property_type), monthly_rates(series), date_col)


def enrich_sales(spark: SparkSession, root: str) -> DataFrame:
    return enrich(sold_history(spark, root), rate_series(spark, root), "CloseDate")


def enrich_listings(spark: SparkSession, root: str) -> DataFrame:
    return enrich(listing_history(spark, root), rate_series(spark, root), "ListingContractDate")


def clean(enriched: DataFrame) -> DataFrame:
    """Enriched sales that pass every quality check, without the flags."""
    return keep_clean(add_quality_flags(enriched, with_any=False))


def clean_sales(spark: SparkSession, root: str) -> DataFrame:
    return clean(enrich_sales(spark, root))


def engineer_sales(spark: SparkSession, root: str) -> DataFrame:
    return engineer(clean_sales(spark, root))


def flagged_sales(engineered: DataFrame, approx: bool = False) -> DataFrame:
    """Engineered sales with the three outlier flags; fences from the whole input."""
    return screen_outliers(engineered, OUTLIER_COLUMNS, 1.5, approx)


def filtered_sales(flagged: DataFrame) -> DataFrame:
    return drop_outliers(flagged, OUTLIER_COLUMNS)


PLACE_AND_PRICE = ["Latitude", "Longitude", "YrMo", "Price_Per_SqFt"]


def spatial(engineered: DataFrame, k: int = 500, seed: int = 42, n_init: int = 10,
            max_iter: int = 10_000) -> DataFrame:
    """Micro-neighbourhood, its previous-month price level, and distance to the coast.

    Fitting and the price panel need four columns, which are stored for them.
    The sales themselves are read once, when the result is, and only the
    columns that its reader asks for.
    """
    places = saved(engineered.select(*PLACE_AND_PRICE), f"{new_job_dir(engineered.sparkSession, 'located-sales')}/located_sales")
    centres = fit_micro_neighborhoods(places, k=k, seed=seed, n_init=n_init, max_iter=max_iter)
    momentum = price_momentum(area_monthly_price(assign_micro_neighborhoods(places, centres), LABEL), LABEL)
    # The panel has at most k labels times the months of the history: bounded, so broadcast.
    joined = attach_momentum(assign_micro_neighborhoods(engineered, centres), momentum, LABEL, broadcast=True)
    return add_distance_to_coast(joined)
