import datetime as dt

from pyspark.sql import functions as F

from homestat.operators.metrics import engineer, sample_rows, segment_summary
from homestat.operators.rates import attach_rates, monthly_rates

SCHEMA = ("ListingKey string, CountyOrParish string, PropertyType string, ClosePrice double, "
          "OriginalListPrice double, LivingArea double, DaysOnMarket double, ListingContractDate date, "
          "PurchaseContractDate date, CloseDate date")


def test_zero_list_price_gives_null_ratio_left_out_of_the_mean(spark):
    d = dt.date(2025, 1, 10)
    rows = [("a", "C", "Residential", 100.0, 0.0, 10.0, 1.0, d, d + dt.timedelta(days=3), d + dt.timedelta(days=9)),
            ("b", "C", "Residential", 300.0, 200.0, 10.0, 1.0, d, d + dt.timedelta(days=5), None),
            ("c", None, "Residential", 1.0, 1.0, 1.0, 1.0, d, d, d)]
    eng = engineer(spark.createDataFrame(rows, SCHEMA))
    got = {r["ListingKey"]: r for r in eng.collect()}
    assert got["a"]["Price_Ratio"] is None and got["b"]["Price_Ratio"] == 1.5
    assert got["a"]["Listing_to_Contract_Days"] == 3 and got["a"]["Contract_to_Close_Days"] == 6
    assert got["b"]["YrMo"] is None and got["a"]["YrMo"] == "2025-01" and got["a"]["Month"] == 1
    summary = segment_summary(eng, "CountyOrParish").collect()
    assert len(summary) == 1 and summary[0]["CountyOrParish"] == "C"
    assert summary[0]["Price_Ratio"] == 1.5 and summary[0]["ClosePrice"] == 200.0
    assert summary[0]["Listing_to_Contract_Days"] == 4.0


def test_sample_is_repeatable_across_partitionings(spark):
    df = spark.createDataFrame([("k1", "2025-01"), ("k2", "2025-02"), ("k3", "2025-03")],
                               "ListingKey string, extract_month string")
    a = [tuple(r) for r in sample_rows(df, ["ListingKey", "extract_month"], 5).collect()]
    b = [tuple(r) for r in sample_rows(df.repartition(3), ["ListingKey", "extract_month"], 5).collect()]
    assert a == b and len(a) == 3
    expected = sorted([("k1", "2025-01"), ("k2", "2025-02"), ("k3", "2025-03")],
                      key=lambda r: __import__("hashlib").md5(f"42:{r[0]}:{r[1]}".encode()).hexdigest())
    assert a == expected


def test_rate_join_keeps_every_row(spark):
    series = spark.createDataFrame([(dt.date(2025, 1, 2), 6.0), (dt.date(2025, 1, 9), 7.0),
                                    (dt.date(2025, 2, 6), None)], "date date, rate_30yr_fixed double")
    monthly = monthly_rates(series)
    assert [tuple(r) for r in monthly.collect()] == [("2025-01", 6.5)]
    sales = spark.createDataFrame([("a", dt.date(2025, 1, 31)), ("b", dt.date(2025, 2, 1)), ("c", None),
                                   ("a", dt.date(2025, 1, 31))], "ListingKey string, CloseDate date")
    out = attach_rates(sales, monthly, "CloseDate")
    rows = sorted((r["ListingKey"], r["year_month"], r["rate_30yr_fixed"]) for r in out.collect())
    assert rows == [("a", "2025-01", 6.5), ("a", "2025-01", 6.5), ("b", "2025-02", None), ("c", None, None)]
    assert F is not None
