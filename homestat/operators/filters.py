"""Row selections of the export history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homestat.functions import month_start, next_month_start


def filter_property_type(df: DataFrame, value: str = "Residential") -> DataFrame:
    """Rows whose ``PropertyType`` equals ``value`` exactly; case and spaces matter, NULL is dropped."""
    return df.where(F.col("PropertyType") == F.lit(value))


def in_month(date_col: str, month: str):
    """Predicate: ``date_col`` lies in ``[first day of month, first day of next month)``."""
    return (F.col(date_col) >= F.lit(month_start(month))) & (F.col(date_col) < F.lit(next_month_start(month)))


def closed_in_month(df: DataFrame, month: str) -> DataFrame:
    """Closed sales of one month: ``MlsStatus`` exactly ``Closed`` and ``CloseDate`` in the month."""
    return df.where((F.col("MlsStatus") == F.lit("Closed")) & in_month("CloseDate", month))


def listed_in_month(df: DataFrame, month: str) -> DataFrame:
    """Listings of one month, any status: ``ListingContractDate`` in the month."""
    return df.where(in_month("ListingContractDate", month))
