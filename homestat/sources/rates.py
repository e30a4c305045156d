"""The weekly 30-year fixed mortgage rate series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from homestat.functions import parse_date_text, parse_plain_number


def read_rate_series(observations: DataFrame) -> DataFrame:
    """Dated numeric observations ``(date, rate_30yr_fixed)`` from a two-column series.

    Columns are taken by position: the first is the observation date and the
    second the rate in percent. A rate that is not a plain decimal (the
    series marks gaps with ``.``) is NULL.
    """
    first, second = observations.columns[:2]
    d = observations.schema[first].dataType
    date = F.col(first) if isinstance(d, T.DateType) else (
        F.to_date(F.col(first)) if isinstance(d, T.TimestampType) else parse_date_text(first))
    r = observations.schema[second].dataType
    rate = parse_plain_number(second) if isinstance(r, T.StringType) else F.col(second).cast("double")
    return observations.select(date.alias("date"), rate.alias("rate_30yr_fixed"))


def read_rate_series_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a headed two-column rate CSV as text, then type it with ``read_rate_series``."""
    raw = spark.read.options(header="true").schema("c0 string, c1 string").csv(path)
    return read_rate_series(raw)
