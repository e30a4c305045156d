import datetime as dt

from pyspark.sql import functions as F

from homestat.functions import parse_date_text, parse_plain_number, round2, percent_label
from homestat.sources.history import type_history


def test_plain_numbers(spark):
    texts = ["abc", "NaN", "N/A", "12d", "1,200", "3.0", " 725000 ", "-1", "", None, "null", "--", "1e5", "7."]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_plain_number("t")).collect()]
    assert got == [None, None, None, None, None, 3.0, 725000.0, -1.0, None, None, None, None, None, None]


def test_date_texts(spark):
    texts = ["2026-02-30", "2026", "2026-02-03T10:00:00Z", "2025-03-14T08:00:00.000Z", " 2025-03-14 ",
             "05/14/2025", "0000-00-00", "2024-13-01", "2025-03-14 junk", "N/A", "", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_date_text("t")).collect()]
    assert got == [None, None, dt.date(2026, 2, 3), dt.date(2025, 3, 14), dt.date(2025, 3, 14),
                   None, None, None, None, None, None, None]


def test_round_half_even_by_scaling(spark):
    df = spark.createDataFrame([(0.125,), (1.015,), (2.675,), (-1.005,), (None,)], "x double")
    got = [r[0] for r in df.select(round2("x")).collect()]
    assert got == [0.12, 1.01, 2.68, -1.0, None]
    assert [r[0] for r in df.select(percent_label(round2("x"))).collect()][:2] == ["0.12%", "1.01%"]


def test_type_history_casts_declared_fields_and_passes_others(spark):
    df = spark.createDataFrame(
        [("k1", "2026-02-03", "725000", "1.5E7", "true", "x", "4005000000475")],
        "ListingKey string, CloseDate string, ClosePrice string, OriginalListPrice string, "
        "ViewYN string, Unknown string, ListingKeyNumeric string")
    out = type_history(df, ["ListingKey", "CloseDate", "ClosePrice", "LivingArea"])
    row = out.collect()[0]
    types = dict(out.dtypes)
    assert types["CloseDate"] == "date" and types["ClosePrice"] == "double" and types["ViewYN"] == "boolean"
    assert types["LivingArea"] == "double" and row["LivingArea"] is None
    assert row["OriginalListPrice"] == 1.5e7 and row["Unknown"] == "x" and row["ListingKeyNumeric"] == 4005000000475
    assert out.columns[:6] == ["ListingKey", "CloseDate", "ClosePrice", "OriginalListPrice", "ViewYN", "Unknown"]


def test_nan_in_typed_double_becomes_null(spark):
    df = spark.createDataFrame([(float("nan"),), (1.0,)], "Latitude double")
    assert [r[0] for r in type_history(df).collect()] == [None, 1.0]
    assert F is not None
