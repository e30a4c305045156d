"""Connected components of a graph whose links are rows of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homestat.llm.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Map every linked node to the smallest node of its component.

    ``links`` has columns a and b of one ordered type. Returns (node, root)
    for every node except the roots. Links are re-hung in turns from each
    node's larger, then smaller neighbours to its smallest neighbour, until
    every component is a star; the number of turns grows with the logarithm
    of the graph. Minima are combined before the shuffle, so a node with very
    many links costs no more than others.
    """
    links = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        large = stored(large, "links")
        lowest = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(lowest, "a").select(F.when(F.col("b") == F.col("m"), F.col("a")).otherwise(F.col("b")).alias("a"),
                                               F.col("m").alias("b")).distinct()
        links = stored(small, "links")
        unfinished = links.join(links.select(F.col("a").alias("inner")).distinct(), F.col("b") == F.col("inner"), "left_semi")
        if unfinished.isEmpty() and links.groupBy("a").count().where("count > 1").isEmpty():
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
