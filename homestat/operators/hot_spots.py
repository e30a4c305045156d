"""Places where homes sell for markedly more or less than elsewhere, judged with their surroundings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CELLS_PER_DEGREE = 16
MARKED = 1.96  # standard deviations from which on a place stands out


def price_cells(sales: DataFrame, cells_per_degree: int = CELLS_PER_DEGREE) -> DataFrame:
    """Sales and mean ``Price_Per_SqFt`` of each square of the map; sales without price or place are left out."""
    number = {name: F.floor(F.col(c) * cells_per_degree).cast("int") for name, c in (("cell_row", "Latitude"), ("cell_column", "Longitude"))}
    return (sales.dropna(subset=["Latitude", "Longitude", "Price_Per_SqFt"]).groupBy(*[c.alias(name) for name, c in number.items()])
            .agg(F.count(F.lit(1)).alias("sales"), F.avg("Price_Per_SqFt").alias("Price_Per_SqFt")))


def find_hot_spots(cells: DataFrame, marked: float = MARKED) -> DataFrame:
    """``cells`` with the Getis-Ord score of each with its eight neighbours, and whether the place is hot, cold or none.

    The score compares the sum of a cell and its neighbours with what the whole
    map leads one to expect, in standard deviations; NULL on an even map. Pass
    stored cells, since they are read three times. Each cell hands its value to
    its neighbours, so no cell is compared with any other.
    """
    n, mean, spread = cells.agg(F.count(F.lit(1)), F.avg("Price_Per_SqFt"), F.stddev_pop("Price_Per_SqFt")).first()
    steps = F.array(*[F.struct(F.lit(i).alias("down"), F.lit(j).alias("right")) for i in (-1, 0, 1) for j in (-1, 0, 1)])
    around = (cells.select("cell_row", "cell_column", "Price_Per_SqFt", F.inline(steps))
              .groupBy((F.col("cell_row") + F.col("down")).alias("cell_row"), (F.col("cell_column") + F.col("right")).alias("cell_column"))
              .agg(F.count(F.lit(1)).alias("w"), F.sum("Price_Per_SqFt").alias("t")))
    w, t = F.col("w").cast("double"), F.col("t")
    score = F.when((w < n) & F.lit(bool(spread)), (t - w * F.lit(mean)) / (F.lit(spread) * F.sqrt((n * w - w * w) / F.lit(max(n - 1, 1)))))
    spot = F.when(F.col("score") >= marked, "hot").when(F.col("score") <= -marked, "cold").otherwise("none")
    return cells.join(around, ["cell_row", "cell_column"]).select("cell_row", "cell_column", "sales", "Price_Per_SqFt", score.alias("score")) \
        .withColumn("spot", spot)
