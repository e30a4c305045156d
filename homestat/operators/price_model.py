"""A model of sale prices from the size, place and time of past sales.

A linear model explains the logarithm of the price. It follows the bulk of the
sales and gives single extreme prices little weight. Preparing the columns is
part of the fitted pipeline, so a saved model takes sales as they are.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import Imputer, OneHotEncoder, SQLTransformer, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homestat.functions.literals import literal_table
from homestat.operators.quantiles import exact_quantiles

# Sizes are capped where exports hold slips of the pen; a missing one takes the median of the learned sales.
_PREPARED = """SELECT *, ln(CAST(LivingArea AS DOUBLE)) AS size_log, CAST(least(BedroomsTotal, 12) AS DOUBLE) AS bedrooms,
    CAST(least(BathroomsTotalInteger, 12) AS DOUBLE) AS bathrooms, CAST(LivingArea IS NULL AS DOUBLE) AS size_missing,
    datediff(CloseDate, DATE'2020-01-01') / 365.25 AS years, Latitude AS latitude_degrees, Longitude AS longitude_degrees,
    coalesce(nullif(upper(trim(CountyOrParish)), ''), 'UNKNOWN') AS county,
    coalesce(nullif(upper(trim(City)), ''), 'UNKNOWN') AS town FROM __THIS__"""
_SIZES = ["size_log", "bedrooms", "bathrooms"]
_PLACES = ["county", "town"]


def fit_price_model(sales: DataFrame, strength: float = 0.01) -> PipelineModel:
    """Learn prices from engineered ``sales``; those without a positive price or a close date are left out.

    ``strength`` holds the effects of rare places back.
    """
    known = sales.where((F.col("ClosePrice") > 0) & F.col("CloseDate").isNotNull()).withColumn("price_log", F.log("ClosePrice"))
    filled = [f"{c}_filled" for c in _SIZES]
    return Pipeline(stages=[
        SQLTransformer(statement=_PREPARED),
        Imputer(inputCols=_SIZES, outputCols=filled, strategy="median"),
        StringIndexer(inputCols=_PLACES, outputCols=[f"{c}_index" for c in _PLACES], handleInvalid="keep"),
        OneHotEncoder(inputCols=[f"{c}_index" for c in _PLACES], outputCols=[f"{c}_vector" for c in _PLACES], handleInvalid="keep"),
        VectorAssembler(inputCols=[*filled, "size_missing", "years", *[f"{c}_vector" for c in _PLACES]], outputCol="features"),
        LinearRegression(featuresCol="features", labelCol="price_log", predictionCol="predicted_log", loss="huber", regParam=strength, maxIter=200),
    ]).fit(known)


def estimate_prices(sales: DataFrame, model: PipelineModel) -> DataFrame:
    """``sales`` with ``predicted_price`` in whole dollars; always positive, also where sizes or places are missing."""
    estimate = F.greatest(F.round(F.exp("predicted_log")), F.lit(1.0))
    return model.transform(sales).select(*[F.col(f"`{c}`") for c in sales.columns], estimate.alias("predicted_price"))


def estimate_errors(estimates: DataFrame, price_per_sqft: float | None) -> DataFrame:
    """Median relative errors over the sales of known size: of ``predicted_price``, and of ``price_per_sqft`` times the living area."""
    known = estimates.where(F.col("LivingArea").isNotNull())
    guess = F.lit(price_per_sqft).cast("double") * F.col("LivingArea")
    errors = {"model": F.abs(F.col("predicted_price") / F.col("ClosePrice") - 1), "plain guess": F.abs(guess / F.col("ClosePrice") - 1)}
    medians = exact_quantiles(known, errors, [0.5])
    return literal_table(estimates.sparkSession, [(name, medians[name][0.5]) for name in errors], "estimate string, median_error double")
