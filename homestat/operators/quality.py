"""Data-quality flags and the cleaning filter.

A comparison with a missing value is false, so a record missing a price or a
date is not flagged; only missing coordinates are. Every flag therefore goes
through ``flag`` and is never NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homestat.functions import flag

NUMERIC_FLAGS = ["invalid_numeric_flag"]
TIMELINE_FLAGS = ["listing_after_close_flag", "purchase_after_close_flag", "negative_timeline_flag"]
COORDINATE_FLAGS = ["missing_coord_flag", "zero_coord_flag", "positive_lon_flag", "out_of_state_flag"]
QUALITY_FLAGS = NUMERIC_FLAGS + TIMELINE_FLAGS + COORDINATE_FLAGS

# Bounding box of the market, in degrees; the edges pass.
STATE_LAT = (32.0, 43.0)
STATE_LON = (-125.0, -114.0)


def flag_invalid_numerics(df: DataFrame) -> DataFrame:
    """``invalid_numeric_flag``: non-positive price or area, or negative days on market, bedrooms or bathrooms."""
    c = F.col
    cond = ((c("ClosePrice") <= 0) | (c("LivingArea") <= 0) | (c("DaysOnMarket") < 0)
            | (c("BedroomsTotal") < 0) | (c("BathroomsTotalInteger") < 0))
    return df.withColumn("invalid_numeric_flag", flag(cond))


def flag_timeline(df: DataFrame) -> DataFrame:
    """Listing after close, purchase contract after close, listing after purchase contract. Equal dates pass."""
    c = F.col
    return df.withColumns({
        "listing_after_close_flag": flag(c("ListingContractDate") > c("CloseDate")),
        "purchase_after_close_flag": flag(c("PurchaseContractDate") > c("CloseDate")),
        "negative_timeline_flag": flag(c("ListingContractDate") > c("PurchaseContractDate")),
    })


def flag_coordinates(df: DataFrame, lat: tuple[float, float] = STATE_LAT,
                     lon: tuple[float, float] = STATE_LON) -> DataFrame:
    """Missing, zero, positive-longitude and out-of-box coordinates; the flags overlap."""
    la, lo = F.col("Latitude"), F.col("Longitude")
    return df.withColumns({
        "missing_coord_flag": flag(la.isNull() | lo.isNull()),
        "zero_coord_flag": flag((la == 0) | (lo == 0)),
        "positive_lon_flag": flag(lo > 0),
        "out_of_state_flag": flag((la < lat[0]) | (la > lat[1]) | (lo < lon[0]) | (lo > lon[1])),
    })


def add_quality_flags(df: DataFrame, with_any: bool = True) -> DataFrame:
    """All eight quality flags, plus ``any_flag`` when ``with_any``."""
    out = df.transform(flag_invalid_numerics).transform(flag_timeline).transform(flag_coordinates)
    if with_any:
        out = out.withColumn("any_flag", any_true(QUALITY_FLAGS))
    return out


def any_true(flags: list[str]):
    """OR of boolean flag columns that are never NULL."""
    cond = F.lit(False)
    for f in flags:
        cond = cond | F.col(f)
    return cond


def keep_clean(flagged: DataFrame, flags: list[str] = QUALITY_FLAGS) -> DataFrame:
    """Rows with no flag set, without the flag columns (and ``any_flag``) this module added."""
    drop = [f for f in flags + ["any_flag"] if f in flagged.columns]
    return flagged.where(~any_true(flags)).drop(*drop)
