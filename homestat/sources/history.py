"""Monthly export history: typing at ingest, and reading headed monthly files.

Every export carries the same field names but not the same types: a field can
arrive as text, as a typed Parquet column, or be missing from one month's
file. ``type_history`` casts a history once to the declared schema, so all
later stages work on typed columns.
"""

from __future__ import annotations

import csv
import io
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from homestat import schema as S
from homestat.functions.parsing import date_text_sql, plain_number_sql, whole_number_sql


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def typed_sql(src: T.DataType, name: str) -> str:
    """SQL text casting column ``name`` of type ``src`` to its declared type, leniently.

    Dates and the five validated numbers follow the strict text rules of
    ``parse_date_text`` and ``parse_plain_number``; other numbers read any
    numeric text; NaN becomes NULL; a field of unknown name passes unchanged.
    """
    c = _q(name)
    target = S.field_type(name)
    if isinstance(target, T.DateType):
        if isinstance(src, T.DateType):
            return c
        if isinstance(src, T.TimestampType):
            return f"to_date({c})"
        return date_text_sql(name)
    if isinstance(target, T.DoubleType):
        if isinstance(src, T.StringType):
            if name in S.TEXT_NUMERIC_FIELDS:
                return plain_number_sql(name)
            v = f"try_cast(trim({c}) AS DOUBLE)"
            return f"CASE WHEN NOT isnan({v}) THEN {v} END"
        if isinstance(src, (T.FloatType, T.DoubleType)):
            return f"CASE WHEN NOT isnan({c}) THEN CAST({c} AS DOUBLE) END"
        return f"CAST({c} AS DOUBLE)"
    if isinstance(target, T.LongType):
        if isinstance(src, T.StringType):
            return whole_number_sql(name)
        if isinstance(src, (T.FloatType, T.DoubleType)):
            return f"CASE WHEN {c} = floor({c}) THEN try_cast({c} AS BIGINT) END"
        return f"CAST({c} AS BIGINT)"
    if isinstance(target, T.BooleanType):
        if isinstance(src, T.BooleanType):
            return c
        return f"try_cast(trim(CAST({c} AS STRING)) AS BOOLEAN)"
    if isinstance(src, T.StringType):
        return c
    return f"CAST({c} AS STRING)"


def type_history(df: DataFrame, fields: list[str] | None = None) -> DataFrame:
    """Cast every known export field of ``df`` to its declared type.

    Columns keep their names and order; unknown columns pass through
    unchanged. With ``fields``, a declared field the input lacks is added as
    a typed NULL, so months exported with fewer fields still align. The
    projection is one ``selectExpr``, a single narrow step.
    """
    known = set(S.SOLD_FIELDS) | set(S.LISTING_FIELDS)
    exprs = [f"{typed_sql(f.dataType, f.name)} AS {_q(f.name)}" if f.name in known else _q(f.name)
             for f in df.schema.fields]
    present = set(df.columns)
    for f in fields or []:
        if f not in present:
            exprs.append(f"CAST(NULL AS {S.field_type(f).simpleString()}) AS {_q(f)}")
    return df.selectExpr(*exprs)


def union_history(frames: list[DataFrame]) -> DataFrame:
    """Bag union aligned by column name; a column a frame lacks is NULL."""
    if not frames:
        raise ValueError("union_history needs at least one frame")
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def _list_files(spark: SparkSession, pattern: str) -> list[str]:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(pattern)
    fs = path.getFileSystem(conf)
    statuses = fs.globStatus(path) or []
    return sorted(str(s.getPath().toString()) for s in statuses if s.isFile())


def _header(spark: SparkSession, path: str) -> list[str]:
    """The header of one CSV file: only its first line is read, through the file system API."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    stream = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).open(p)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        line = reader.readLine()
    finally:
        stream.close()
    if not line:
        return []
    return next(csv.reader(io.StringIO(line.lstrip("\ufeff"))))


# Files whose first line is read at the same time.
HEADER_READERS = 32

CSV_READ_OPTIONS = {"header": "true", "escape": '"', "multiLine": "true", "mode": "FAILFAST"}


def read_monthly_csv(spark: SparkSession, pattern: str, fields: list[str] | None = None) -> DataFrame:
    """Read every headed CSV export matching ``pattern`` as one text table.

    Files are grouped by header, and each group is read in one scan with its
    own header applied by position, so months with reordered or missing
    fields align by name. A repeated header name keeps its first column.
    Each row also gets ``source_file``. Values stay text; pass the result to
    ``type_history``.
    """
    files = _list_files(spark, pattern)
    if not files:
        raise FileNotFoundError(pattern)
    groups: dict[tuple[str, ...], list[str]] = {}
    with ThreadPoolExecutor(HEADER_READERS) as pool:
        headers = list(pool.map(lambda f: tuple(_header(spark, f)), files))
    for f, header in zip(files, headers):
        if header:
            groups.setdefault(header, []).append(f)
    if not groups:
        raise ValueError(f"no file matching {pattern} has a header")
    frames = []
    for header, paths in groups.items():
        positional = [f"_c{i}" for i in range(len(header))]
        sch = T.StructType([T.StructField(p, T.StringType(), True) for p in positional])
        raw = spark.read.options(**CSV_READ_OPTIONS).schema(sch).csv(paths)
        first_place: dict[str, int] = {}
        for i, name in enumerate(header):
            first_place.setdefault(name, i)
        frames.append(raw.select(*[F.col(positional[i]).alias(name) for name, i in first_place.items()],
                                 F.input_file_name().alias("source_file")))
    out = union_history(frames)
    if fields is not None:
        missing = [f for f in fields if f not in out.columns]
        out = out.select(*out.columns, *[F.lit(None).cast("string").alias(f) for f in missing])
    return out


# The export month in a file path: an ``extract_month=yyyy-MM`` folder, or ``yyyyMM`` ending the file name.
_MONTH_FOLDER = r"extract_month=(\d{4}-\d{2})"
_MONTH_SUFFIX = r"(\d{4})(\d{2})\.csv$"


def load_csv_history(spark: SparkSession, pattern: str, fields: list[str]) -> DataFrame:
    """Read headed monthly CSV exports as one typed history.

    Files are aligned by header name (``read_monthly_csv``) and cast to the
    declared types (``type_history``). When the files carry no
    ``extract_month`` column, it is taken from the path: an
    ``extract_month=yyyy-MM`` folder, or a file name ending in ``yyyyMM.csv``.
    """
    raw = read_monthly_csv(spark, pattern, fields)
    if S.EXTRACT_MONTH not in raw.columns:
        src = F.col("source_file")
        folder = F.regexp_extract(src, _MONTH_FOLDER, 1)
        suffix = F.concat_ws("-", F.regexp_extract(src, _MONTH_SUFFIX, 1), F.regexp_extract(src, _MONTH_SUFFIX, 2))
        month = F.when(folder != "", folder).when(suffix != "-", suffix)
        raw = raw.withColumn(S.EXTRACT_MONTH, month)
    return type_history(raw, fields)
