"""Turning points of price series: the best division of each into stretches of steady level.

A division costs the squared distance of every month from its stretch's mean,
plus a fee for each stretch, so a new stretch must explain more than noise does.
Dynamic programming finds the cheapest of all divisions. A series has one value
per month, so each fits into a task however many sales are behind it.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEE = 3.0  # times the noise variance and the logarithm of the series' length
MIN_MONTHS = 3  # of a stretch, so that one odd month is no turn


def noise_variance(values: np.ndarray) -> float:
    """Variance of a series around its level, from the median step between neighbours, which few turns barely move."""
    steps = np.abs(np.diff(values))
    return float((np.median(steps) / 0.6745) ** 2 / 2) if len(steps) else 0.0


def best_division(values: np.ndarray, fee: float, shortest: int = 1) -> list[int]:
    """Starts of the stretches of the cheapest division into stretches of at least ``shortest`` values (or a single one)."""
    n = len(values)
    sums, squares = (np.concatenate(([0.0], np.cumsum(x))) for x in (values - values.mean(), (values - values.mean()) ** 2))
    shortest = max(1, min(shortest, n))
    cost, start = np.full(n + 1, np.inf), np.zeros(n + 1, int)
    cost[0] = 0
    for end in range(shortest, n + 1):
        first = np.arange(end - shortest + 1)
        spread = squares[end] - squares[first] - (sums[end] - sums[first]) ** 2 / (end - first)
        total = cost[first] + np.maximum(spread, 0) + fee
        start[end] = total.argmin()
        cost[end] = total[start[end]]
    starts, at = [], n
    while at:
        at = int(start[at])
        starts.append(at)
    return starts[::-1]


def price_stretches(panel: DataFrame, area: str, fee: float = FEE, shortest: int = MIN_MONTHS) -> DataFrame:
    """Stretches of steady price of each ``area`` in ``panel`` (area, YrMo, Price_Per_SqFt), a row each.

    Returns the area, first_month, last_month, months (those with sales), the
    mean Price_Per_SqFt of the stretch (geometric, as levels are compared by
    ratio) and change_percent from the stretch before, NULL for the first.
    """
    def divide(months: pd.DataFrame) -> pd.DataFrame:
        months = months.sort_values("YrMo")
        values = np.log(months["Price_Per_SqFt"].to_numpy())
        starts = best_division(values, fee * max(noise_variance(values), 1e-12) * np.log(max(len(values), 2)), shortest)
        ends = [*starts[1:], len(values)]
        levels = np.array([values[a:b].mean() for a, b in zip(starts, ends)])
        return pd.DataFrame({area: months[area].iloc[0], "first_month": months["YrMo"].to_numpy()[starts],
                             "last_month": months["YrMo"].to_numpy()[np.array(ends) - 1], "months": np.subtract(ends, starts),
                             "Price_Per_SqFt": np.exp(levels), "change_percent": np.expm1(np.diff(levels, prepend=np.nan)) * 100})

    priced = panel.where(F.col(area).isNotNull() & F.col("YrMo").isNotNull() & (F.col("Price_Per_SqFt") > 0)).select(area, "YrMo", "Price_Per_SqFt")
    found = priced.groupBy(area).applyInPandas(
        divide, f"`{area}` string, first_month string, last_month string, months int, Price_Per_SqFt double, change_percent double")
    return found.withColumn("change_percent", F.when(~F.isnan("change_percent"), F.col("change_percent")))
