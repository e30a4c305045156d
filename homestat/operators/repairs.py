"""Recover sales whose only fault is their coordinates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from homestat.operators import quality

SIGN, POSTAL_CODE, NONE = "sign", "postal_code", "none"


def five_digit_code(postal_code: Column | str) -> Column:
    """The five digits a postal code starts with; NULL when it does not start with five."""
    return F.nullif(F.regexp_extract(F.trim(postal_code), "^[0-9]{5}", 0), F.lit(""))


def postal_code_centres(clean: DataFrame) -> DataFrame:
    """Mean coordinates of the clean sales of each postal code: at most 100,000 rows, as codes have five digits."""
    return (clean.select(five_digit_code("PostalCode").alias("code"), "Latitude", "Longitude").where(F.col("code").isNotNull())
            .groupBy("code").agg(F.avg("Latitude").alias("centre_lat"), F.avg("Longitude").alias("centre_lon")))


def repair_coordinates(flagged: DataFrame) -> DataFrame:
    """Rows of ``flagged`` dropped only for their coordinates, with mended ones and ``repair``, how they were mended.

    ``sign``: the longitude had the wrong sign. ``postal_code``: the home is
    placed at the centre of its postal code's clean sales. ``none``: neither
    helps, and the coordinates are NULL. The flag columns are dropped.
    """
    faults, misplaced = quality.any_true(quality.NUMERIC_FLAGS + quality.TIMELINE_FLAGS), quality.any_true(quality.COORDINATE_FLAGS)
    centres = postal_code_centres(flagged.where(~faults & ~misplaced))
    turned = quality.flag_coordinates(
        flagged.where(~faults & misplaced).drop(*quality.QUALITY_FLAGS).withColumn("Longitude", -F.col("Longitude")))
    placed = turned.withColumns({"__turned": ~misplaced, "__code": five_digit_code("PostalCode")}) \
        .join(F.broadcast(centres), F.col("__code") == F.col("code"), "left")
    return placed.withColumns({
        "repair": F.when(F.col("__turned"), SIGN).when(F.col("centre_lat").isNotNull(), POSTAL_CODE).otherwise(NONE),
        "Latitude": F.when(F.col("__turned"), F.col("Latitude")).otherwise(F.col("centre_lat")),
        "Longitude": F.when(F.col("__turned"), F.col("Longitude")).otherwise(F.col("centre_lon")),
    }).drop("__turned", "__code", "code", "centre_lat", "centre_lon", *quality.COORDINATE_FLAGS)
