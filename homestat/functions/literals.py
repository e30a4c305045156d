"""Small tables of known values, built in the JVM from SQL literals.

Used for results that are a handful of numbers (fences, medians, wanted
ranks); building them from SQL text needs no Python worker.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def _literal(value, dtype: T.DataType) -> str:
    sql_type = dtype.simpleString()
    if value is None:
        return f"CAST(NULL AS {sql_type})"
    if isinstance(dtype, T.StringType):
        return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"
    if isinstance(dtype, T.BooleanType):
        return "TRUE" if value else "FALSE"
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        v = float(value)
        return f"CAST({v!r} AS DOUBLE)" if math.isfinite(v) else f"CAST('{v}' AS DOUBLE)"
    return f"CAST({int(value)} AS {sql_type})"


def literal_table(spark: SparkSession, rows: list[tuple], schema: str | T.StructType) -> DataFrame:
    """A DataFrame of ``rows`` with ``schema`` (a DDL string or a StructType)."""
    sch = T._parse_datatype_string(schema) if isinstance(schema, str) else schema
    names = ", ".join(f"`{f.name}`" for f in sch.fields)
    if not rows:
        nulls = ", ".join(_literal(None, f.dataType) for f in sch.fields)
        return spark.sql(f"SELECT * FROM VALUES ({nulls}) AS t({names}) WHERE FALSE")
    values = ", ".join("(" + ", ".join(_literal(v, f.dataType) for v, f in zip(r, sch.fields)) + ")" for r in rows)
    return spark.sql(f"SELECT * FROM VALUES {values} AS t({names})")
