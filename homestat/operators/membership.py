"""Set most rows of a wide table aside before joining it with a few keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FILTER_BITS = 1 << 20


def may_be_in(value: Column, table: DataFrame, column: str) -> Column:
    """True for every value that ``column`` of ``table`` has, and for few others.

    The filter has a fixed size, whatever the table's: the more keys it holds,
    the more rows pass, but none is missed. So wide rows that cannot match stay
    where they are, and only the others are shuffled.
    """
    bit = F.pmod(F.xxhash64(F.col(column)), F.lit(FILTER_BITS))
    words = dict(table.select(bit.alias("bit")).groupBy(F.floor(F.col("bit") / 64)).agg(
        F.expr("bit_or(shiftleft(1L, CAST(bit % 64 AS int)))")).collect())
    if not words:
        return F.lit(False)
    array = F.from_json(F.lit(str([words.get(i, 0) for i in range(FILTER_BITS // 64)])), "array<bigint>")
    mine = F.pmod(F.xxhash64(value), F.lit(FILTER_BITS))
    return F.call_function("getbit", F.element_at(array, (F.floor(mine / 64) + 1).cast("int")), (mine % 64).cast("int")) == 1
