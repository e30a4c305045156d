"""A stored sold history partitioned by export month, refreshed one month at a time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from homestat import schema as S
from homestat.session import finish_output, prepare_output


def store_history(history: DataFrame, path: str, source: str = "history", replace: bool = False) -> None:
    """Write a history table partitioned by ``extract_month``, tagging each row with ``source``."""
    spark = history.sparkSession
    prepare_output(spark, path, replace)
    history.withColumn("source", F.lit(source)).write.mode("overwrite") \
        .partitionBy(S.EXTRACT_MONTH).parquet(path)
    finish_output(spark, path)


def _plain_text(c, src: T.DataType):
    """Typed export values as the text a history stores: ISO dates and plain decimals."""
    if isinstance(src, T.DateType):
        return F.date_format(c, "yyyy-MM-dd")
    if isinstance(src, (T.DoubleType, T.FloatType)):
        # The shortest text of a double has an exponent only from ten million on or below a thousandth.
        text = c.cast("string")
        spelled = F.when(F.abs(c) >= 1, text.try_cast("decimal(38,10)").cast("string")) \
            .otherwise(text.try_cast("decimal(38,30)").cast("string"))
        exact = F.when(text.contains("E") & (spelled.try_cast("double") == c), spelled).otherwise(text)
        return F.when(exact.contains(".") & ~exact.contains("E"), F.regexp_replace(exact, r"\.?0+$", "")).otherwise(exact)
    return c.cast("string")


def _as_history_columns(export: DataFrame, history_schema: T.StructType) -> DataFrame:
    cols = []
    src = {f.name: f.dataType for f in export.schema.fields}
    for f in history_schema.fields:
        if f.name in export.columns:
            if isinstance(f.dataType, T.StringType) and not isinstance(src[f.name], T.StringType):
                cols.append(_plain_text(F.col(f.name), src[f.name]).alias(f.name))
            else:
                cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return export.select(*cols)


def refresh_month(spark: SparkSession, path: str, fresh: DataFrame, month: str, replace: bool = False) -> DataFrame:
    """Replace month ``month`` of the stored history at ``path`` with ``fresh`` rows.

    Only that month's partition is overwritten; rerunning gives the same
    table. The fresh rows are cast to the stored column types and tagged
    ``source = 'feed'``. Returns the stored history read back.
    """
    prepare_output(spark, path, replace)
    stored = spark.read.parquet(path)
    sch = T.StructType([f for f in stored.schema.fields if f.name not in (S.EXTRACT_MONTH, "source")])
    rows = _as_history_columns(fresh, sch).withColumns({"source": F.lit("feed"), S.EXTRACT_MONTH: F.lit(month)})
    target = f"{path.rstrip('/')}/{S.EXTRACT_MONTH}={month}"
    # The month's partition folder is replaced as a whole; other months are never touched.
    rows.drop(S.EXTRACT_MONTH).write.mode("overwrite").parquet(target)
    finish_output(spark, path)
    return spark.read.parquet(path)
