import datetime as dt
import json
import os

from homestat import schema as S
from homestat.sources import feed
from homestat.sources.history import read_monthly_csv, type_history
from homestat.sources.stage import read_dataset, write_dataset

FEED_SCHEMA = ("page_id long, query_kind string, extract_month string, page_no int, fetched_at timestamp, "
               "http_status int, body string")
T0 = dt.datetime(2026, 3, 1, 12, 0, 0)


def _write(path, text):
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write(text)


def test_monthly_files_align_by_header_name(spark, scratch):
    # Made-up monthly files: reordered columns, and a header that repeats a name.
    _write(os.path.join(scratch, "m1.csv"), "x,y\n1,2\n")
    _write(os.path.join(scratch, "m2.csv"), "y,x\n4,3\n")
    _write(os.path.join(scratch, "m3.csv"), "x,y,x\n5,6,5\n")
    df = read_monthly_csv(spark, os.path.join(scratch, "m*.csv"))
    got = sorted((r["x"], r["y"]) for r in df.collect())
    assert got == [("1", "2"), ("3", "4"), ("5", "6")]
    assert [c for c in df.columns if c != "source_file"] == ["x", "y"]


def test_headed_files_with_quotes_and_line_breaks(spark, scratch):
    # Made-up address text with a comma, doubled quotes and a line break inside quotes.
    _write(os.path.join(scratch, "s.csv"), 'ListingKey,UnparsedAddress,ClosePrice\nk1,"12 ""Oak"", Apt 3\nUnit B",725000\n')
    df = type_history(read_monthly_csv(spark, os.path.join(scratch, "s.csv")))
    row = df.collect()[0]
    assert row["UnparsedAddress"] == '12 "Oak", Apt 3\nUnit B' and row["ClosePrice"] == 725000.0


def test_stage_round_trip_keeps_every_value(spark, scratch):
    rows = [("k1", '12 "Oak", Apt 3\nUnit B', "  padded  ", "", 1234567.891, dt.date(2025, 2, 3), True),
            ("k2", None, "Café Ñandú", None, None, None, None),
            ("k2", None, "Café Ñandú", None, None, None, None),
            ("k3", "\u0001", "\u0001\u0001x", "x\u0001", None, None, None)]  # control characters made up for the test
    df = spark.createDataFrame(rows, "ListingKey string, UnparsedAddress string, City string, SubdivisionName string, "
                                     "ClosePrice double, CloseDate date, ViewYN boolean")
    path = os.path.join(scratch, "stage")
    write_dataset(df, path)
    write_dataset(df, path)
    back = read_dataset(spark, path, df.schema)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(rows, key=str)


def _page(page_id, body, status=200, fetched=T0, month="2026-02", kind="sold"):
    return (page_id, kind, month, 0, fetched, status, body)


def _records(spark, pages):
    parsed = feed.parse_pages(feed.latest_fetches(spark.createDataFrame(pages, FEED_SCHEMA)))
    return parsed, feed.page_records(parsed)


def test_feed_pages_status_reasons_and_retries(spark):
    # Made-up feed responses: a good page, an empty page, an error body, a truncated body, a failed fetch,
    # and a page fetched twice whose later fetch replaces the earlier one.
    good = json.dumps({"value": [{"ListingKey": "a", "MlsStatus": "Closed"}, {"ListingKey": "b"}],
                       "@odata.nextLink": "next"})
    pages = [_page(1, good), _page(2, json.dumps({"value": []})), _page(3, json.dumps({"error": "x"})),
             _page(4, '{"value": [{"ListingKey": "t"'), _page(5, good, status=500),
             _page(6, good, fetched=T0), _page(6, json.dumps({"value": [{"ListingKey": "new"}]}),
                                               fetched=T0 + dt.timedelta(days=20)),
             _page(6, json.dumps({"value": [{"ListingKey": "new"}]}), fetched=T0 + dt.timedelta(days=20))]
    parsed, recs = _records(spark, pages)
    reasons = {r["page_id"]: r["reason"] for r in feed.quarantine(parsed).collect()}
    assert reasons == {3: "no_value", 4: "invalid_json", 5: "http_status"}
    got = sorted((r["page_id"], r["record_index"], r["__rec"]["ListingKey"]) for r in recs.collect())
    assert got == [(1, 0, "a"), (1, 1, "b"), (6, 0, "new")]


def test_only_whole_json_bodies_count_but_names_may_repeat(spark):
    # Made-up bodies: a repeated field name, then ones that are no JSON value or go on after it.
    bodies = ['{"value": [{"ListingKey": "a", "City": "x", "City": "y"}], "value2": 1}', '{"value": []} more', '{"value": []}]', "", " ", "{'value': []}",
              '{"value": [NaN]}', '{"value": [], "x": NaN}', '{"value": [{"a": b}]}', "[1]", "7", '{"value": {"a": 1}}', '{"value": null}', ' {"value": [1, {"ListingKey": "b"}]} \n']
    parsed, recs = _records(spark, [_page(i, b) for i, b in enumerate(bodies)])
    reasons = {r["page_id"]: r["reason"] for r in parsed.collect()}
    assert [reasons[i] for i in range(14)] == [None, *["invalid_json"] * 8, *["no_value"] * 4, None]
    assert sorted((r["page_id"], r["record_index"], r["__rec"]["ListingKey"]) for r in recs.collect()) == [(0, 0, "a"), (13, 1, "b")]


def test_conform_missing_extra_and_number_forms(spark):
    # Made-up records: one lacks most fields and carries an extra one; numbers come as JSON numbers and text.
    recs = [{"ListingKey": "a", "ListAgentEmail": "agent@example.test", "ClosePrice": 12500000.0,
             "LivingArea": "1,250", "DaysOnMarket": "12", "ListingKeyNumeric": 4005000000475.0,
             "CloseDate": "2026-02-03T00:00:00Z", "ViewYN": True, "BedroomsTotal": None},
            {"ListingKey": "b", "ClosePrice": "N/A", "ListingKeyNumeric": "12.5", "LivingArea": 7.25e5}]
    _, r = _records(spark, [_page(1, json.dumps({"value": recs}))])
    out = r.selectExpr("record_index", f"{feed.present_fields_sql(S.SOLD_FIELDS)} AS present",
                       *[f"{feed.typed_field_sql(f)} AS `{f}`" for f in S.SOLD_FIELDS])
    rows = {x["ListingKey"]: x for x in out.collect()}
    assert "ListAgentEmail" not in out.columns and len(out.columns) == 2 + len(S.SOLD_FIELDS)
    a, b = rows["a"], rows["b"]
    assert a["present"] == 8 and b["present"] == 4
    assert a["ClosePrice"] == 12500000.0 and a["LivingArea"] is None and a["DaysOnMarket"] == 12.0
    assert a["ListingKeyNumeric"] == 4005000000475 and a["CloseDate"] == dt.date(2026, 2, 3)
    assert a["ViewYN"] is True and a["City"] is None
    assert b["ClosePrice"] is None and b["ListingKeyNumeric"] is None and b["LivingArea"] == 725000.0


def test_writing_never_replaces_a_folder_the_library_did_not_make(spark, scratch):
    import pytest
    foreign = os.path.join(scratch, "users_folder")
    os.makedirs(foreign)
    _write(os.path.join(foreign, "keep.txt"), "not ours")
    df = spark.createDataFrame([("k",)], "ListingKey string")
    with pytest.raises(FileExistsError):
        write_dataset(df, foreign)
    assert os.path.exists(os.path.join(foreign, "keep.txt"))
    write_dataset(df, foreign, replace=True)
    write_dataset(df, foreign)
    assert [r[0] for r in read_dataset(spark, foreign, df.schema).collect()] == ["k"]


def test_csv_history_takes_the_month_from_the_file_name(spark, scratch):
    from homestat.sources.history import load_csv_history
    # Made-up monthly export files named by month, with reordered headers.
    _write(os.path.join(scratch, "Sold202602.csv"), "ListingKey,ClosePrice,CloseDate\nk1,725000,2026-02-03\n")
    _write(os.path.join(scratch, "Sold202603.csv"), "CloseDate,ListingKey,ClosePrice\n2026-03-09,k2,N/A\n")
    df = load_csv_history(spark, os.path.join(scratch, "Sold*.csv"), S.SOLD_FIELDS)
    got = sorted((r["ListingKey"], r["extract_month"], r["ClosePrice"], r["CloseDate"]) for r in df.collect())
    assert got == [("k1", "2026-02", 725000.0, dt.date(2026, 2, 3)), ("k2", "2026-03", None, dt.date(2026, 3, 9))]
    assert set(S.SOLD_FIELDS) <= set(df.columns) and dict(df.dtypes)["ViewYN"] == "boolean"
