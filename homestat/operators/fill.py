"""How well each exported field is filled, month by month."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from homestat.schema import EXTRACT_MONTH


def is_filled(field: T.StructField) -> Column:
    """Whether a field holds anything: not NULL, NaN, or text of nothing but spaces, tabs and line breaks."""
    c = F.col("`" + field.name.replace("`", "``") + "`")
    if isinstance(field.dataType, T.StringType):
        return F.length(F.btrim(c, F.lit(" \t\r\n"))) > 0
    if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
        return c.isNotNull() & ~F.isnan(c)
    return c.isNotNull()


def field_fill(history: DataFrame) -> DataFrame:
    """Per export month and field: records, how many hold a value, their share, and its change since the month before.

    All fields are counted in one pass over the history; what follows sees one
    row per month and field. A field that is empty all month keeps its row.
    """
    fields = [f for f in history.schema.fields if f.name != EXTRACT_MONTH]
    months = history.groupBy(EXTRACT_MONTH).agg(
        F.count(F.lit(1)).alias("records"),
        F.array(*[F.struct(F.lit(f.name).alias("field"), F.count_if(is_filled(f)).alias("filled")) for f in fields]).alias("counts"))
    percent = F.col("filled") / F.col("records") * 100
    earlier = Window.partitionBy("field").orderBy(EXTRACT_MONTH)
    return (months.select(EXTRACT_MONTH, "records", F.inline("counts")).withColumn("filled_percent", percent)
            .select(EXTRACT_MONTH, "field", "records", "filled", "filled_percent",
                    (F.col("filled_percent") - F.lag("filled_percent").over(earlier)).alias("change_points")))
