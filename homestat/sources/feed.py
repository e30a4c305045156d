"""Stored feed pages: retries, unreadable pages, and records.

A feed page is one stored response of the property feed: a JSON body with a
``value`` array of records. Pages can be stored more than once (retries);
the latest fetch of a ``page_id`` is the one that counts. A page is
unusable when its status is not 200, its body is not valid JSON, or it has
no ``value`` array; such pages give no records and are listed with the
reason, so that an export is never silently partial.

Each body is parsed once, into the texts of its records, and each record
twice: with every field as text (field presence and text values), and with the
numeric fields as DOUBLE (JSON numbers keep their exact value; Spark would
otherwise re-render them as text, e.g. ``1.25E7``). No parse leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from homestat import schema as S
from homestat.functions.parsing import date_text_sql, plain_number_sql, whole_number_sql
from homestat.operators.membership import may_be_in

PAGE_COLUMNS = ["page_id", "query_kind", "extract_month", "page_no", "fetched_at", "http_status"]

# Fields read as JSON numbers, so their exact value survives.
_NUMERIC = S.DOUBLE_FIELDS + S.LONG_FIELDS
_NUMBER_SCHEMA = T.StructType([T.StructField(f, T.DoubleType()) for f in _NUMERIC])


def latest_fetches(pages: DataFrame) -> DataFrame:
    """One row per ``page_id``: its latest fetch.

    Rows equal in ``page_id`` and ``fetched_at`` are copies, so any of them
    will do. Retried pages are found from ids alone, here and now; only their
    bodies are shuffled and ranked, all others pass straight through.
    """
    retried = pages.groupBy("page_id").agg(F.count("*").alias("fetches")).where("fetches > 1")
    doubtful = may_be_in(F.col("page_id"), retried, "page_id")
    latest = Window.partitionBy("page_id").orderBy(F.col("fetched_at").desc())
    again = pages.where(doubtful).withColumn("__rank", F.row_number().over(latest))
    return pages.where(~doubtful).unionByName(again.where(F.col("__rank") == 1).drop("__rank"))


def _once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """``df`` with a costly ``value`` that is worked out once per row, however often later steps use it.

    Spark repeats an ordinary column's expression in every filter on it, but never that of a generator.
    """
    return df.withColumn(name, F.explode_outer(F.array(value)))


# Only what the JSON standard allows; a field name may occur more than once.
_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_END = "__end_of_page"


def parse_pages(latest: DataFrame) -> DataFrame:
    """Add ``reason`` (NULL for a usable page) and ``__value``, the JSON text of each entry of its value array."""
    ok = F.coalesce(F.col("http_status") == 200, F.lit(False))
    # A field after the body is only read if the body is one whole JSON value.
    enclosed = F.concat(F.lit('{"page":'), "body", F.lit(f',"{_END}":true}}'))
    parsed = _once(latest, "__page", F.when(ok, F.from_json(enclosed, f"page STRUCT<value: ARRAY<STRING>>, `{_END}` BOOLEAN", _STRICT_JSON)))
    value = F.when(F.col(f"__page.{_END}"), F.col("__page.page.value"))
    # Without an array of values, a second look tells whether the body is JSON at all.
    text = F.from_json(enclosed, f"page STRING, `{_END}` BOOLEAN", _STRICT_JSON)
    valid = F.coalesce(text[_END], F.lit(False)) & (text["page"].isNotNull() | (F.trim("body") == "null"))
    reason = F.when(~ok, F.lit("http_status")).when(value.isNull(), F.when(valid, F.lit("no_value")).otherwise(F.lit("invalid_json")))
    return parsed.withColumns({"__value": value, "reason": reason}).drop("__page")


def quarantine(parsed: DataFrame) -> DataFrame:
    """Unusable pages with the reason: ``http_status``, ``invalid_json`` or ``no_value``."""
    return parsed.where(F.col("reason").isNotNull()) \
        .select("page_id", "query_kind", "extract_month", "http_status", "reason")


def page_records(parsed: DataFrame) -> DataFrame:
    """One row per record of every usable page: page columns, ``record_index``, ``__rec`` and ``__nums``.

    An empty ``value`` array gives no rows, nor does an entry that is no object.
    """
    usable = parsed.where(F.col("reason").isNull())
    entries = usable.select(*PAGE_COLUMNS, F.posexplode("__value").alias("record_index", "__entry")) \
        .where(F.col("__entry").startswith("{"))
    fields = F.struct(F.from_json("__entry", "map<string, string>").alias("__rec"), F.from_json("__entry", _NUMBER_SCHEMA).alias("__nums"))
    return _once(entries, "__fields", fields).select(
        *PAGE_COLUMNS, F.col("record_index").cast("int").alias("record_index"), "__fields.__rec", "__fields.__nums")


def _lit(name: str) -> str:
    return "'" + name.replace("\\", "\\\\").replace("'", "\\'") + "'"


def field_text_sql(name: str) -> str:
    """SQL text of a record field's text as given; NULL when absent or JSON null."""
    return f"__rec[{_lit(name)}]"


def field_text(name: str) -> Column:
    return F.expr(field_text_sql(name))


def typed_field_sql(name: str) -> str:
    """SQL text of a record field as its declared type.

    Dates follow ``parse_date_text``; numbers given as JSON numbers keep
    their value, numbers given as text follow ``parse_plain_number``;
    ``ListingKeyNumeric`` is kept only when it is a whole number.
    """
    t = S.field_type(name)
    text = field_text_sql(name)
    if isinstance(t, T.DateType):
        return _on_text(date_text_sql, text)
    if isinstance(t, T.DoubleType):
        num = f"__nums.`{name}`"
        return (f"CASE WHEN {num} IS NOT NULL AND NOT isnan({num}) AND abs({num}) != double('inf') "
                f"THEN {num} ELSE {_on_text(plain_number_sql, text)} END")
    if isinstance(t, T.LongType):
        num = f"__nums.`{name}`"
        exact = f"try_cast({text} AS DECIMAL(38, 10))"
        return (f"coalesce({_on_text(whole_number_sql, text)}, "
                f"CASE WHEN {num} IS NOT NULL AND {exact} = floor({exact}) THEN try_cast({exact} AS BIGINT) END)")
    if isinstance(t, T.BooleanType):
        return f"try_cast(trim({text}) AS BOOLEAN)"
    return text


def _on_text(rule, text_sql: str) -> str:
    """Apply a column-name text rule to an arbitrary SQL text expression."""
    return rule("\x00").replace("`\x00`", text_sql)


def present_fields_sql(fields: list[str]) -> str:
    """SQL text: how many of ``fields`` the record carries, NULL or not."""
    wanted = ", ".join(_lit(f) for f in dict.fromkeys(fields))
    return f"CAST(size(array_intersect(array_distinct(map_keys(__rec)), array({wanted}))) AS INT)"


def conform(records: DataFrame, fields: list[str], keep: list[str] | None = None) -> DataFrame:
    """Project records onto an export layout: every field typed, absent fields NULL, others dropped.

    One ``selectExpr``: a single narrow projection however wide the layout.
    """
    return records.selectExpr(*[f"`{c}`" for c in (keep or [])],
                              *[f"{typed_field_sql(f)} AS `{f}`" for f in fields])
