"""Intermediate tables of the corpus operators, kept in the cluster's shared folder."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from homestat.session import new_job_dir


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a folder of tables."""
    return spark.read.parquet(f"{root}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared folder and read it back.

    Later jobs then reuse the rows instead of computing them again, see the
    same generated ids each time, and do not depend on any one executor.
    """
    path = f"{new_job_dir(df.sparkSession, name)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


FILTER_BITS = 1 << 20


def may_be_in(value: Column, table: DataFrame, column: str) -> Column:
    """True for every value that ``column`` of ``table`` has, and for few others.

    Lets a query set most rows of a wide table aside before joining it with a
    few keys, so that their texts are not shuffled. The filter has a fixed
    size: the more keys it holds, the more rows pass, but none is missed.
    """
    bit = F.pmod(F.xxhash64(F.col(column)), F.lit(FILTER_BITS))
    words = dict(table.select(bit.alias("bit")).groupBy(F.floor(F.col("bit") / 64)).agg(
        F.expr("bit_or(shiftleft(1L, CAST(bit % 64 AS int)))")).collect())
    array = F.from_json(F.lit(str([words.get(i, 0) for i in range(FILTER_BITS // 64)])), "array<bigint>")
    mine = F.pmod(F.xxhash64(value), F.lit(FILTER_BITS))
    return F.call_function("getbit", F.element_at(array, (F.floor(mine / 64) + 1).cast("int")), (mine % 64).cast("int")) == 1


def in_slices(batches: Iterator[pd.DataFrame], rows: int = 256) -> Iterator[pd.DataFrame]:
    """The rows of Arrow batches a few at a time, so that a task holds the results of a few texts only."""
    for batch in batches:
        for at in range(0, len(batch), rows):
            yield batch.iloc[at:at + rows]
