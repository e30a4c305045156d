import datetime as dt

from homestat.operators.quality import QUALITY_FLAGS, add_quality_flags, keep_clean

SCHEMA = ("ListingKey string, ClosePrice double, LivingArea double, DaysOnMarket double, BedroomsTotal double, "
          "BathroomsTotalInteger double, ListingContractDate date, PurchaseContractDate date, CloseDate date, "
          "Latitude double, Longitude double, flagstone string")
D = dt.date(2025, 5, 1)


def row(key, price=500000.0, area=1500.0, dom=10.0, beds=3.0, baths=2.0, listed=D, purchase=D, close=D,
        lat=34.0, lon=-118.0):
    return (key, price, area, dom, beds, baths, listed, purchase, close, lat, lon, "granite")


def flags_of(spark, rows):
    out = add_quality_flags(spark.createDataFrame(rows, SCHEMA)).collect()
    return {r["ListingKey"]: {f for f in QUALITY_FLAGS if r[f]} for r in out}, out


def test_missing_price_and_dates_are_not_flagged(spark):
    got, out = flags_of(spark, [row("a", price=None, close=None, purchase=None)])
    assert got["a"] == set()
    assert all(r[f] is not None for r in out for f in QUALITY_FLAGS + ["any_flag"])


def test_numeric_rules(spark):
    got, _ = flags_of(spark, [row("zero_price", price=0.0), row("zero_beds_dom", beds=0.0, dom=0.0),
                              row("neg_baths", baths=-1.0), row("zero_area", area=0.0)])
    assert got["zero_price"] == {"invalid_numeric_flag"}
    assert got["zero_beds_dom"] == set()
    assert got["neg_baths"] == {"invalid_numeric_flag"} and got["zero_area"] == {"invalid_numeric_flag"}


def test_timeline_rules(spark):
    got, _ = flags_of(spark, [row("equal"),
                              row("late_listing", listed=D + dt.timedelta(days=5), purchase=D + dt.timedelta(days=6)),
                              row("late_purchase", purchase=D + dt.timedelta(days=1)),
                              row("negative", listed=D + dt.timedelta(days=1), close=D + dt.timedelta(days=9))])
    assert got["equal"] == set()
    assert got["late_listing"] == {"listing_after_close_flag", "purchase_after_close_flag"}
    assert got["late_purchase"] == {"purchase_after_close_flag"}
    assert got["negative"] == {"negative_timeline_flag"}


def test_coordinate_rules(spark):
    got, _ = flags_of(spark, [row("edge", lat=32.0, lon=-125.0), row("zero", lat=0.0, lon=0.0),
                              row("flipped", lat=34.0, lon=118.0), row("missing", lat=None, lon=-118.0)])
    assert got["edge"] == set()
    assert got["zero"] == {"zero_coord_flag", "out_of_state_flag"}
    assert got["flipped"] == {"positive_lon_flag", "out_of_state_flag"}
    assert got["missing"] == {"missing_coord_flag"}


def test_keep_clean_drops_flagged_rows_and_only_its_own_flags(spark):
    df = add_quality_flags(spark.createDataFrame([row("ok"), row("bad", price=-5.0), row("nulls", price=None)],
                                                 SCHEMA))
    clean = keep_clean(df)
    assert sorted(r["ListingKey"] for r in clean.collect()) == ["nulls", "ok"]
    assert "flagstone" in clean.columns and not any(f in clean.columns for f in QUALITY_FLAGS + ["any_flag"])
