"""Stage outputs: save a table for the next stage or a BI tool, and read it back.

Delimited text is written with a header and no row index, and with quoting
that keeps commas, quotes, line breaks and surrounding spaces; NULL is an
empty field and empty text a quoted empty field, so both survive a round
trip. Parquet is the better choice when no person reads the file.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from homestat.session import finish_output, prepare_output

CSV_WRITE_OPTIONS = {
    "header": "true",
    "escape": '"',
    "quote": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}

CSV_READ_OPTIONS = {
    "header": "true",
    "escape": '"',
    "quote": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    # An unquoted empty field is NULL and a quoted one ("") is empty text: the reader hands
    # unquoted empty fields over as this control character, which Spark then reads as NULL.
    "nullValue": "\u0001",
    "emptyValue": "",
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "mode": "FAILFAST",
}


NULL_MARK = CSV_READ_OPTIONS["nullValue"]


def _with_text(df: DataFrame, change: Callable[[Column], Column], keep: list[str] | None) -> DataFrame:
    """``df`` with ``change`` made to text that starts with the NULL mark, except in the columns ``keep``."""
    texts = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType) and f.name not in (keep or [])]
    columns = {name: F.col("`" + name.replace("`", "``") + "`") for name in texts}
    return df.withColumns({name: F.when(c.startswith(NULL_MARK), change(c)).otherwise(c) for name, c in columns.items()})


def mark_text(df: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """``df`` ready for delimited text: text that would be read as NULL gets one more mark, except in the columns ``keep``."""
    return _with_text(df, lambda c: F.concat(F.lit(NULL_MARK), c), keep)


def unmark_text(df: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Rows read from delimited text as they were before ``mark_text``."""
    return _with_text(df, lambda c: F.substring(c, 2, 2**31 - 1), keep)


def write_dataset(df: DataFrame, path: str, fmt: str = "csv", partition_by: list[str] | None = None,
                  replace: bool = False) -> None:
    """Write ``df`` to ``path``, replacing an earlier copy the library wrote.

    A folder the library did not make is only replaced with ``replace``.
    """
    spark = df.sparkSession
    prepare_output(spark, path, replace)
    if fmt == "csv":
        df = mark_text(df, partition_by)
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    if fmt == "csv":
        w.options(**CSV_WRITE_OPTIONS).csv(path)
    elif fmt == "parquet":
        w.parquet(path)
    else:
        raise ValueError(f"unsupported format {fmt!r}")
    finish_output(spark, path)


def read_dataset(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "csv",
                 partition_by: list[str] | None = None) -> DataFrame:
    """Read a stage written by ``write_dataset`` with its declared schema.

    Name the columns it is partitioned by, if any, so that filters on them
    still skip whole partitions of delimited text.
    """
    if fmt == "csv":
        rows = spark.read.options(**CSV_READ_OPTIONS).schema(schema).csv(path)
        return unmark_text(rows, partition_by)
    if fmt == "parquet":
        return spark.read.schema(schema).parquet(path)
    raise ValueError(f"unsupported format {fmt!r}")


def saved(df: DataFrame, path: str, fmt: str = "parquet") -> DataFrame:
    """Write ``df`` as a stage and return it as read back, so that later steps start from the stored rows."""
    write_dataset(df, path, fmt)
    return read_dataset(df.sparkSession, path, df.schema, fmt)
