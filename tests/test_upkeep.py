"""Resales, repaired coordinates, field checks, monthly updates and merged stream files."""

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from homestat.operators import fill, quality, repairs, resales
from homestat.plans import market_store, stages
from homestat.sources.tables import read_table
from homestat.streaming import feed_stream

SALE = "ListingKey string, extract_month string, CloseDate date, ClosePrice double, UnparsedAddress string"


def test_resales_follow_one_home(spark):
    day = dt.date
    sales = [("a", "2024-01", day(2024, 1, 5), 100.0, "1 Peña  St"), ("b", "2024-06", day(2024, 6, 1), 150.0, " 1 PEÑA\tst\n"),
             ("c", "2024-06", day(2024, 6, 1), 999.0, "1 peña st"), ("d", "2024-07", day(2024, 7, 1), 10.0, "1 pena st"),
             ("e", "2024-07", day(2024, 7, 1), 75.0, "1 Peña St"), ("e", "2024-06", day(2024, 6, 20), 80.0, "1 Peña St"),
             ("f", "2024-01", day(2024, 1, 1), 1.0, " "), ("g", "2024-02", day(2024, 2, 1), 2.0, " "), ("h", "2024-02", day(2024, 2, 1), 2.0, None),
             ("i", "2024-02", None, 2.0, "1 Peña St"), ("j", "2024-08", day(2024, 8, 1), None, "1 Peña St")]
    rows = {r.ListingKey: r for r in resales.resales(spark.createDataFrame(sales, SALE)).collect()}
    assert {k: (r.previous_key, r.gain_percent) for k, r in rows.items()} == {"b": ("a", 50.0), "e": ("b", -50.0), "j": ("e", None)}
    assert rows["e"].days_between == 30


def test_repaired_coordinates_raise_no_flag(spark, data_dir):
    flagged = quality.add_quality_flags(stages.enrich_sales(spark, os.path.join(data_dir, "sf0.01")), with_any=False)
    repaired = repairs.repair_coordinates(flagged).cache()
    placed = quality.flag_coordinates(repaired.where(F.col("repair") != repairs.NONE))
    assert {r[0] for r in placed.select("repair").distinct().collect()} == {repairs.SIGN, repairs.POSTAL_CODE}
    assert placed.where(quality.any_true(quality.COORDINATE_FLAGS)).isEmpty()
    assert repaired.where("repair = 'none' AND (Latitude IS NOT NULL OR Longitude IS NOT NULL)").isEmpty()


def test_a_field_no_longer_sent_shows_as_empty(spark):
    rows = [("2024-01", "x", 1.0), ("2024-01", " \t\r\n", float("nan")), ("2024-03", None, 0.0), ("2024-03", "", 2.0)]
    report = fill.field_fill(spark.createDataFrame(rows, "extract_month string, `a.b` string, n double")).collect()
    assert {(r.extract_month, r.field): (r.records, r.filled, r.change_points) for r in report} == {
        ("2024-01", "a.b"): (2, 1, None), ("2024-03", "a.b"): (2, 0, -50.0), ("2024-01", "n"): (2, 1, None), ("2024-03", "n"): (2, 2, 50.0)}


def _tables(spark, path):
    return {name: sorted(map(str, spark.read.parquet(f"{path}/{name}").collect())) for name in ("history", "cleaned", "engineered")}


def test_monthly_update_replaces_one_month_and_can_run_again(spark, data_dir, scratch):
    root, month = os.path.join(data_dir, "sf0.001"), "2026-02"
    pages, series = read_table(spark, root, "feed_pages"), stages.rate_series(spark, root)
    market_store.build_store(read_table(spark, root, "sold_records"), series, scratch + "/store")
    files = {os.path.join(d, f) for d, _, names in os.walk(scratch) for f in names if f.endswith(".parquet") and month not in d}
    market_store.update_month(pages, series, scratch + "/store", month)
    first = _tables(spark, scratch + "/store")
    skipped = market_store.update_month(pages, series, scratch + "/store", month)
    assert _tables(spark, scratch + "/store") == first
    assert all(os.path.exists(f) for f in files)  # no other month was written again
    assert {"page_id", "reason"} <= set(skipped.columns)


def _page(page_id, month, fetched, prices):
    # Made-up feed pages: odd texts must come through a merge unchanged.
    texts = [None, "", " a\nb ", "\u0001"]
    records = [{"ListingKey": f"{page_id}-{i}", "MlsStatus": "Closed", "CloseDate": f"{month}-10", "ClosePrice": p, "City": texts[i % 4]}
               for i, p in enumerate(prices)]
    return (page_id, "sold", month, page_id, dt.datetime(2025, 1, fetched), 200, json.dumps({"value": records}))


def test_merged_files_keep_every_record_and_the_stream_goes_on(spark, scratch):
    landing, out = f"{scratch}/landing", f"{scratch}/out"

    def arrive(*pages):
        spark.createDataFrame(list(pages), feed_stream.FEED_PAGE_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        feed_stream.start(spark, landing, out).awaitTermination()

    def records():
        return sorted(map(str, feed_stream.export_view(spark, out, "sold").drop("batch_id", "fetched_at").collect()))

    def merge():
        return {r.extract_month: (r.records, r.files_before, r.files_after) for r in feed_stream.merge_files(spark, out, "sold").collect()}

    arrive(_page(1, "2024-01", 1, [1, 1, 2, 3]), _page(2, "2024-02", 1, [5]))
    arrive(_page(3, "2024-01", 2, [7, 8]))
    before = records()
    assert merge() == {"2024-01": (6, 2, 1), "2024-02": (1, 1, 1)} and records() == before
    assert merge() == {"2024-01": (6, 1, 1), "2024-02": (1, 1, 1)} and records() == before
    arrive(_page(1, "2024-01", 3, [9]), _page(4, "2024-01", 3, [4]))  # page 1 again, now with one record
    assert len(records()) == 5 and merge() == {"2024-01": (4, 2, 1), "2024-02": (1, 1, 1)} and len(records()) == 5
    # A merge that stopped before it was noted leaves files that nobody reads.
    feed_stream.export_view(spark, out, "sold").write.partitionBy("extract_month").parquet(f"{out}/sold/merged/run=stopped")
    assert len(records()) == 5
