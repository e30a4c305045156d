import datetime as dt
import json
import os

from pyspark.sql import functions as F

from homestat.sources import exports, history_store
from homestat.streaming import feed_stream

FEED_SCHEMA = ("page_id long, query_kind string, extract_month string, page_no int, fetched_at timestamp, "
               "http_status int, body string")
T0 = dt.datetime(2026, 3, 2, 8, 0, 0)


def _rec(key, close, status="Closed", listed="2026-01-05"):
    return {"ListingKey": key, "MlsStatus": status, "CloseDate": close, "ListingContractDate": listed,
            "PropertyType": "Residential", "ClosePrice": 700000}


def _pages(spark):
    # Made-up stored feed pages: February and March sold queries, a retried page, an error page,
    # a page fetched weeks late, and a January page whose records all fall outside January.
    feb = json.dumps({"value": [_rec("a", "2026-02-01"), _rec("b", "2026-03-01"), _rec("c", "2026-02-10", "Closed "),
                                _rec("d", "2026-02-28T10:00:00Z")]})
    feb_retry_old = json.dumps({"value": [_rec("old", "2026-02-02")]})
    mar = json.dumps({"value": [_rec("e", "2026-03-15"), _rec("e", "2026-03-15")]})
    late = json.dumps({"value": [_rec("f", "2026-02-20")]})
    jan = json.dumps({"value": [_rec("g", "2026-02-05")]})
    rows = [(1, "sold", "2026-02", 0, T0, 200, feb),
            (2, "sold", "2026-02", 1, T0, 200, feb_retry_old),
            (2, "sold", "2026-02", 1, T0 + dt.timedelta(hours=1), 200, json.dumps({"value": [_rec("h", "2026-02-03")]})),
            (3, "sold", "2026-03", 0, T0 + dt.timedelta(days=30), 200, mar),
            (4, "sold", "2026-03", 1, T0 + dt.timedelta(days=30), 503, "Service Unavailable"),
            (5, "sold", "2026-02", 2, T0 + dt.timedelta(days=40), 200, late),
            (6, "sold", "2026-01", 0, T0, 200, jan),
            (7, "listing", "2026-01", 0, T0, 200, json.dumps({"value": [_rec("l1", None, "Active", "2026-01-09")]}))]
    return spark.createDataFrame(rows, FEED_SCHEMA)


EXPECTED = [("2026-02", "a"), ("2026-02", "d"), ("2026-02", "h"), ("2026-02", "f"), ("2026-03", "e"), ("2026-03", "e")]


def _keys(df):
    return sorted((r["extract_month"], r["ListingKey"]) for r in df.collect())


def test_export_month_is_replaced_on_rerun(spark, scratch):
    path = os.path.join(scratch, "sold")
    pages = _pages(spark)
    rep = exports.export_month(spark, pages, "sold", "2026-02", path)
    rep = exports.export_month(spark, pages, "sold", "2026-02", path)
    got = _keys(exports.read_export(spark, path, "sold"))
    assert got == sorted(k for k in EXPECTED if k[0] == "2026-02")
    assert rep.rows_per_month == {"2026-02": 4}


def test_backfill_writes_every_month_once_and_empty_months(spark, scratch):
    path = os.path.join(scratch, "sold")
    pages = _pages(spark)
    exports.backfill(spark, pages, "sold", path)
    rep = exports.backfill(spark, pages, "sold", path)
    assert _keys(exports.read_export(spark, path, "sold")) == sorted(EXPECTED)
    assert rep.rows_per_month == {"2026-01": 0, "2026-02": 4, "2026-03": 2}
    assert [(r["page_id"], r["reason"]) for r in rep.skipped.collect()] == [(4, "http_status")]
    assert {"extract_month=2026-01", "extract_month=2026-02", "extract_month=2026-03"} <= set(os.listdir(path))
    # The written exports load back as a typed history, months taken from the folders.
    from homestat import schema as S
    from homestat.sources.history import load_csv_history
    history = load_csv_history(spark, os.path.join(path, "extract_month=*", "*.csv"), S.SOLD_FIELDS)
    assert _keys(history) == sorted(EXPECTED)


def test_refresh_replaces_only_its_month_and_is_idempotent(spark, scratch):
    history = spark.createDataFrame([("x", "2026-01", "1"), ("y", "2026-02", "2"), ("y", "2026-02", "2")],
                                    "ListingKey string, extract_month string, ClosePrice string")
    store = os.path.join(scratch, "history")
    history_store.store_history(history, store)
    fresh = spark.createDataFrame([("z", 5.5e7)], "ListingKey string, ClosePrice double")
    history_store.refresh_month(spark, store, fresh, "2026-02")
    again = history_store.refresh_month(spark, store, fresh, "2026-02")
    got = sorted(tuple(r) for r in again.select("ListingKey", "extract_month", "source", "ClosePrice").collect())
    assert got == [("x", "2026-01", "history", "1"), ("z", "2026-02", "feed", "55000000")]


def test_stream_with_restarts_equals_backfill(spark, scratch):
    pages = _pages(spark)
    landing, out = os.path.join(scratch, "landing"), os.path.join(scratch, "out")
    order = pages.withColumn("day", F.to_date("fetched_at"))
    days = sorted(r[0] for r in order.select("day").distinct().collect())
    for i, day in enumerate(days):
        order.where(F.col("day") == day).drop("day").write.parquet(os.path.join(landing, f"arrival={i:03d}"))
        feed_stream.start(spark, landing, out).awaitTermination()
    # A restart with nothing new must change nothing.
    feed_stream.start(spark, landing, out).awaitTermination()
    assert _keys(feed_stream.export_view(spark, out, "sold")) == sorted(EXPECTED)
    counts = sorted(tuple(r) for r in feed_stream.counts_view(spark, out).collect())
    assert counts == [("listing", "2026-01", 1, 1), ("sold", "2026-01", 1, 0), ("sold", "2026-02", 3, 4),
                      ("sold", "2026-03", 2, 2)]
    assert [(r["page_id"], r["reason"]) for r in feed_stream.quarantine_view(spark, out).collect()] == [
        (4, "http_status")]


def test_refreshed_numbers_keep_their_exact_value(spark, scratch):
    numbers = [725000.0, 12500000.0, 123456789012.125, 0.1234567891234, 0.00001234, 34.123456789012, -0.0005, 0.0]
    history = spark.createDataFrame([("old", "1", "2026-01")], "ListingKey string, ClosePrice string, extract_month string")
    history_store.store_history(history, f"{scratch}/history")
    fresh = spark.createDataFrame([(str(i), n) for i, n in enumerate(numbers)], "ListingKey string, ClosePrice double")
    got = history_store.refresh_month(spark, f"{scratch}/history", fresh, "2026-02").where("source = 'feed'")
    texts = {int(r["ListingKey"]): r["ClosePrice"] for r in got.collect()}
    assert [float(texts[i]) for i in range(len(numbers))] == numbers
    assert texts[0] == "725000" and texts[1] == "12500000" and all("E" not in t for t in texts.values())


def test_export_stores_its_rows_per_month(spark, scratch):
    report = exports.backfill(spark, _pages(spark), exports.SOLD, f"{scratch}/out")
    stored = spark.read.parquet(f"{scratch}/out/_rows").collect()
    assert {r["extract_month"]: r["rows"] for r in stored} == report.rows_per_month == {"2026-01": 0, "2026-02": 4, "2026-03": 2}


def test_exports_keep_control_characters(spark, scratch):
    # A made-up record whose city is the character that marks NULL in delimited text.
    body = json.dumps({"value": [_rec("a", "2026-02-01") | {"City": "\u0001", "SubdivisionName": "\u0001x", "BuilderName": ""}]})
    pages = spark.createDataFrame([(1, "sold", "2026-02", 0, T0, 200, body)], FEED_SCHEMA)
    exports.export_month(spark, pages, "sold", "2026-02", f"{scratch}/sold")
    row = exports.read_export(spark, f"{scratch}/sold", "sold").first()
    assert (row.City, row.SubdivisionName, row.BuilderName, row.Levels) == ("\u0001", "\u0001x", "", None)


def test_a_stream_batch_writes_one_file_for_a_small_month(spark, scratch):
    body = '{"value": [{"ListingKey": "k", "ListingContractDate": "2026-02-03"}]}'  # made up for this test
    pages = spark.range(1, 9, numPartitions=8).selectExpr(
        "id AS page_id", "'listing' AS query_kind", "'2026-02' AS extract_month", "CAST(id AS INT) AS page_no",
        "TIMESTAMP '2026-03-01 00:00:00' AS fetched_at", "200 AS http_status", f"'{body}' AS body")
    feed_stream.process_batch(pages, 0, f"{scratch}/out")
    written = spark.read.parquet(f"{scratch}/out/listing/records")
    assert written.count() == 8 and len(written.inputFiles()) == 1
    assert [tuple(r) for r in feed_stream.counts_view(spark, f"{scratch}/out").collect()] == [("listing", "2026-02", 8, 8)]
