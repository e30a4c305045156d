"""Monthly mortgage rates and the rate join."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from homestat.functions import month_key


def monthly_rates(series: DataFrame) -> DataFrame:
    """Unweighted mean rate per calendar month over the non-null observations.

    Months without a non-null observation have no row.
    """
    return (series
            .where(F.col("date").isNotNull() & F.col("rate_30yr_fixed").isNotNull())
            .groupBy(month_key("date").alias("year_month"))
            .agg(F.avg("rate_30yr_fixed").alias("rate_30yr_fixed")))


def attach_rates(df: DataFrame, monthly: DataFrame, date_col: str) -> DataFrame:
    """Add ``year_month`` of ``date_col`` and that month's mean rate; keeps every row.

    The monthly table has one row per calendar month, 1,200 in a century, so it is broadcast and the history is never
    shuffled for this join. A NULL month never matches.
    """
    keyed = df.withColumn("year_month", month_key(date_col))
    return keyed.join(F.broadcast(monthly.select("year_month", "rate_30yr_fixed")), "year_month", "left")


def rate_coverage(df: DataFrame, dataset: str) -> DataFrame:
    """One row: the dataset name, its row count and the rows without a rate."""
    return df.agg(F.count(F.lit(1)).alias("rows"),
                  F.count_if(F.col("rate_30yr_fixed").isNull()).alias("rows_without_rate")) \
        .select(F.lit(dataset).alias("dataset"), "rows", "rows_without_rate")


def rates_in_force(series: DataFrame) -> DataFrame:
    """The rate in force on every day from the first observation to the last: ``day``, ``rate`` and ``observed``, its observation's date.

    A week without a rate is passed over, so an earlier one stays in force.
    """
    observed = (series.where(F.col("date").isNotNull() & F.col("rate_30yr_fixed").isNotNull())
                .groupBy(F.col("date").alias("observed")).agg(F.max("rate_30yr_fixed").alias("rate")))
    later = F.lead("observed").over(Window.orderBy("observed"))  # one row a week, 5,200 in a century
    return observed.withColumn("until", F.coalesce(F.date_sub(later, 1), "observed")) \
        .select(F.explode(F.sequence("observed", "until")).alias("day"), "rate", "observed")


def attach_rate_in_force(df: DataFrame, daily: DataFrame, date_col: str, rate_name: str, observed_name: str | None = None) -> DataFrame:
    """Add the rate in force on ``date_col``: the latest observation on or before it, however old; keeps every row.

    ``daily`` comes from ``rates_in_force``. It has one row per day, 36,525 in a
    century, so it is broadcast, and the as-of search becomes an ordinary join on
    the day. Days after the last observation use that one.
    """
    last = daily.agg(F.max("day")).first()[0]
    keep = [F.col("rate").alias(rate_name)] + ([F.col("observed").alias(observed_name)] if observed_name else [])
    on_day = F.broadcast(daily.select(F.col("day").alias("__day"), *keep))
    day = F.when(F.col(date_col) > F.lit(last), F.lit(last)).otherwise(F.col(date_col))
    return df.join(on_day, day == F.col("__day"), "left").drop("__day")
