"""The price of one and the same home in every county and month.

One least-squares fit explains the logarithm of the price by the home's size and
an effect of each county and month. Subtracting the means of each county and
month leaves three slopes to fit, so Spark adds up a few sums per county and
month, and only a matrix of three by three is solved outside it.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SIZES = {"area": F.log, "bedrooms": F.col, "bathrooms": F.col}
_SOURCES = {"area": "LivingArea", "bedrooms": "BedroomsTotal", "bathrooms": "BathroomsTotalInteger"}


def standard_home_prices(sales: DataFrame) -> DataFrame:
    """What a home of mean size would cost in each CountyOrParish and YrMo of ``sales``, with the number of sales there.

    Rows that lack a price, size, county or month are left out. The price is
    NULL where the sales don't tell it: if sizes never vary inside a county and
    month, its homes can't be compared with others of another size.
    """
    known = sales.dropna(subset=["CountyOrParish", "YrMo", "ClosePrice", *_SOURCES.values()]).select(
        "CountyOrParish", "YrMo", F.log("ClosePrice").alias("price"), *[change(_SOURCES[name]).cast("double").alias(name) for name, change in SIZES.items()])
    names = [*SIZES, "price"]
    pairs = [(a, b) for i, a in enumerate(names) for b in names[i:] if a != "price"]
    panel = known.groupBy("CountyOrParish", "YrMo").agg(
        F.count(F.lit(1)).alias("sales"), *[F.avg(c).alias(c) for c in names], *[F.covar_pop(a, b).alias(f"{a}_{b}") for a, b in pairs])
    sums = panel.agg(F.sum("sales").alias("n"), *[(F.sum(F.col(c) * F.col("sales")) / F.sum("sales")).alias(c) for c in SIZES],
                     *[F.sum(F.col(f"{a}_{b}") * F.col("sales")).alias(f"{a}_{b}") for a, b in pairs]).first()
    if not sums["n"]:
        return panel.select("CountyOrParish", "YrMo", "sales", F.lit(None).cast("double").alias("standard_home_price"))
    squares = np.array([[sums[f"{min(a, b, key=names.index)}_{max(a, b, key=names.index)}"] for b in SIZES] for a in SIZES])
    scale = np.sqrt(np.maximum(squares.diagonal(), 1e-300))
    values, axes = np.linalg.eigh(squares / np.outer(scale, scale))
    clear = values > 1e-9
    inverse = (axes[:, clear] / values[clear]) @ axes[:, clear].T / np.outer(scale, scale)
    slopes = inverse @ np.array([sums[f"{c}_price"] for c in SIZES])
    # How the standard home differs from the county's mean one, weighed by the slopes.
    gaps = [F.lit(float(sums[c])) - F.col(c) for c in SIZES]
    price = F.exp(F.col("price") + sum(g * F.lit(float(s)) for g, s in zip(gaps, slopes)))
    for blind in (axes[:, ~clear] / scale[:, None]).T:  # a difference in this direction has no known price
        blind = blind / np.abs(blind).max()
        price = F.when(F.abs(sum(g * F.lit(float(x)) for g, x in zip(gaps, blind))) < 1e-6, price)
    return panel.select("CountyOrParish", "YrMo", "sales", price.alias("standard_home_price"))
