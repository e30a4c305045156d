"""Prices of homes: the price model, stored summaries, turning points, hot spots and the standard home."""

import datetime as dt
import itertools
import math
import os

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from homestat.operators import comparables, hot_spots, price_model, price_summaries, standard_home, supply, turning_points
from homestat.plans import stages

SALE = "ListingKey string, extract_month string, CloseDate date, Latitude double, Longitude double, Price_Per_SqFt double"


def test_the_row_exported_last_stands_for_a_sale(spark):
    day = dt.date(2025, 6, 1)
    home = spark.createDataFrame([("h", day, 37.0, -120.0, None)], "ListingKey string, ListingContractDate date, Latitude double, Longitude double, LivingArea double")
    sales = [("a", "2025-01", dt.date(2025, 1, 5), 37.001, -120.0, 100.0), ("a", "2025-02", dt.date(2025, 1, 5), 37.01, -120.0, 300.0),
             ("b", "2025-01", dt.date(2025, 1, 5), 37.002, -120.0, 500.0), ("h", "2025-01", dt.date(2025, 1, 5), 37.0, -120.0, 1.0),
             ("c", "2025-01", day, 37.0, -120.0, 1.0), ("d", "2024-01", dt.date(2024, 5, 31), 37.0, -120.0, 1.0),
             ("e", "2025-01", dt.date(2024, 6, 1), 37.07, -120.0, 200.0), ("f", "2025-01", dt.date(2025, 1, 5), 37.08, -120.0, 1.0)]
    row = comparables.price_by_comparables(home, spark.createDataFrame(sales, SALE)).first()
    assert row.comparable_keys == ["b", "a", "e"] and math.isclose(row.comparable_price_per_sqft, 1000 / 3) and row.estimated_price is None


def test_only_homes_with_few_sales_close_by_are_searched_widely(spark, monkeypatch):
    day, sold = dt.date(2025, 6, 1), dt.date(2025, 1, 5)
    homes = spark.createDataFrame([("city", day, 37.0, -120.0, 2.0), ("country", day, 37.05, -120.0, 2.0)],
                                  "ListingKey string, ListingContractDate date, Latitude double, Longitude double, LivingArea double")
    sales = [(f"s{i}", "2025-01", sold, 37.0 + i * 1e-5, -120.0, 100.0) for i in range(1, 9)]
    sales.append(("s1", "2025-02", sold, 37.04, -120.0, 500.0))  # a later export puts this sale farther off
    asked, search = [], comparables._nearest_within
    monkeypatch.setattr(comparables, "_nearest_within", lambda homes, *rest: asked.append(homes) or search(homes, *rest))
    rows = {r.ListingKey: r for r in comparables.price_by_comparables(homes, spark.createDataFrame(sales, SALE)).collect()}
    assert rows["city"].comparable_keys == ["s2", "s3", "s4", "s5", "s6"] and rows["city"].estimated_price == 200
    assert rows["country"].comparable_keys == ["s1", "s8", "s7", "s6", "s5"] and rows["country"].estimated_price == 360
    assert [r.ListingKey for r in asked[-1].collect()] == ["country"]


def test_price_model_is_kept_and_beats_the_plain_guess(spark, data_dir, scratch):
    sales = stages.engineer_sales(spark, os.path.join(data_dir, "sf0.01")).dropna(subset=["ClosePrice", "CloseDate"]).cache()
    start = dt.date(2026, 1, 1)
    past, later = sales.where(F.col("CloseDate") < F.lit(start)), sales.where(F.col("CloseDate") >= F.lit(start))
    price_model.fit_price_model(past).write().save(f"{scratch}/model")
    model = PipelineModel.load(f"{scratch}/model")
    estimates = price_model.estimate_prices(later, model)
    assert estimates.count() == later.count() and estimates.where("predicted_price IS NULL OR predicted_price <= 0").isEmpty()
    errors = {r.estimate: r.median_error for r in price_model.estimate_errors(estimates, past.agg(F.median("Price_Per_SqFt")).first()[0]).collect()}
    assert errors["model"] <= 0.7 * errors["plain guess"]
    bare = later.limit(3).withColumns({c: F.lit(None).cast(later.schema[c].dataType) for c in
                                       ["LivingArea", "BedroomsTotal", "BathroomsTotalInteger", "City", "CountyOrParish"]})
    assert all(r.predicted_price > 0 for r in price_model.estimate_prices(bare, model).collect())


def _in_tolerance(values, median):
    values, n = sorted(values), len(values)
    near = [v for i, v in enumerate(values, 1) if abs(i - (n + 1) / 2) <= 0.5 + 0.01 * n]
    return near[0] <= median <= near[-1]


def test_medians_of_any_months_come_from_stored_summaries(spark, scratch):
    r = np.random.default_rng(2)
    rows = [("A", f"2025-{m:02d}", float(p)) for m in range(1, 13) for p in r.lognormal(13, 0.5, 700)] + [("B", "2025-03", 5.0), ("B", "2025-03", 9.0)]
    sales = spark.createDataFrame(rows, "CountyOrParish string, YrMo string, ClosePrice double")
    path = f"{scratch}/summaries"
    price_summaries.store_summaries(price_summaries.summarize_months(sales.where("YrMo < '2025-12'")), path)
    price_summaries.store_summaries(price_summaries.summarize_months(sales.where("YrMo = '2025-12'")), path)  # a new month adds its own
    stored = price_summaries.read_summaries(spark, path)
    for first, last in (("2025-01", "2025-12"), ("2025-02", "2025-04"), ("2025-12", "2026-03")):
        for row in price_summaries.range_medians(stored, first, last).collect():
            values = [p for c, m, p in rows if c == row.CountyOrParish and first <= m <= last]
            assert row.sales == len(values) and _in_tolerance(values, row.median_price)
    rolling = {(x.CountyOrParish, x.YrMo): x for x in price_summaries.rolling_medians(stored, 3).collect()}
    assert len(rolling) == 13 and rolling["B", "2025-03"].median_price in (5.0, 9.0)
    assert rolling["A", "2025-06"].sales == 2100 and _in_tolerance([p for c, m, p in rows if c == "A" and "2025-04" <= m <= "2025-06"], rolling["A", "2025-06"].median_price)


def test_best_division_equals_trying_all():
    r = np.random.default_rng(4)
    for shortest in (1, 2):
        for _ in range(40):
            values, fee = np.round(r.normal(0, 1, 8), 2), r.uniform(0.1, 2)

            def cost(starts):
                parts = np.split(values, starts[1:])
                return sum(((p - p.mean()) ** 2).sum() + fee for p in parts) if min(map(len, parts)) >= shortest else np.inf

            every = [[0, *c] for k in range(8) for c in itertools.combinations(range(1, 8), k)]
            assert math.isclose(cost(turning_points.best_division(values, fee, shortest)), min(map(cost, every)), abs_tol=1e-9)


def test_planted_turns_are_found(spark):
    months = [f"{y}-{m:02d}" for y in (2023, 2024, 2025) for m in range(1, 13)]
    noise = np.random.default_rng(1).normal(0, 0.01, 36)
    levels = [500.0] * 12 + [600.0] * 14 + [450.0] * 10
    panel = spark.createDataFrame([("A", m, float(p * math.exp(e))) for m, p, e in zip(months, levels, noise)] + [("B", "2024-01", 7.0), (None, "2024-01", 7.0)],
                                  "CountyOrParish string, YrMo string, Price_Per_SqFt double")
    found = turning_points.price_stretches(panel, "CountyOrParish").orderBy("CountyOrParish", "first_month").collect()
    assert [(r.CountyOrParish, r.first_month, r.months) for r in found] == [("A", "2023-01", 12), ("A", "2024-01", 14), ("A", "2025-03", 10), ("B", "2024-01", 1)]
    assert abs(found[1].change_percent - 20) < 2 and found[0].change_percent is None


def test_a_planted_hot_spot_is_found_and_an_even_map_has_none(spark):
    def spots(price):
        rows = [(37 + i / 16 + 0.01, -120 + j / 16 + 0.01, float(price(i, j))) for i in range(12) for j in range(12)]
        cells = hot_spots.price_cells(spark.createDataFrame(rows, "Latitude double, Longitude double, Price_Per_SqFt double"))
        return {(r.cell_row - 37 * 16, r.cell_column + 120 * 16): r.spot for r in hot_spots.find_hot_spots(cells).collect()}
    found = spots(lambda i, j: 900 if 4 <= i <= 6 and 4 <= j <= 6 else 500 + (i + j) % 2)
    assert found[5, 5] == "hot" and found[0, 11] == "none" and len(found) == 144
    assert set(spots(lambda i, j: 500).values()) == {"none"}


def test_standard_home_equals_one_regression(spark):
    r = np.random.default_rng(3)
    rows = [("AB"[i % 2], f"2025-0{1 + i % 3}", float(np.exp(r.normal(13, 0.3))), float(r.integers(800, 4000)), int(r.integers(1, 6)), int(r.integers(1, 4))) for i in range(90)]
    schema = "CountyOrParish string, YrMo string, ClosePrice double, LivingArea double, BedroomsTotal int, BathroomsTotalInteger int"
    found = {(x.CountyOrParish, x.YrMo): x.standard_home_price for x in standard_home.standard_home_prices(spark.createDataFrame(rows, schema)).collect()}
    groups = sorted({x[:2] for x in rows})
    sizes = np.array([[math.log(x[3]), x[4], x[5]] for x in rows])
    effects = np.array([[x[:2] == g for g in groups] for x in rows], float)
    fit = np.linalg.lstsq(np.hstack([effects, sizes]), np.log([x[2] for x in rows]), rcond=None)[0]
    for g, effect in zip(groups, fit):
        assert math.isclose(found[g], math.exp(effect + fit[len(groups):] @ sizes.mean(axis=0)), rel_tol=1e-9)
    single = spark.createDataFrame([("A", "2025-01", 100.0, 1000.0, 2, 1), ("B", "2025-01", 300.0, 2000.0, 2, 1)], schema)
    assert [x.standard_home_price for x in standard_home.standard_home_prices(single).collect()] == [None, None]
    same = spark.createDataFrame([("A", "2025-01", 100.0, 1000.0, 2, 1), ("B", "2025-01", 300.0, 1000.0, 2, 1)], schema)
    assert sorted(round(x.standard_home_price) for x in standard_home.standard_home_prices(same).collect()) == [100, 300]


def test_unsold_homes_drop_out_of_the_count(spark):
    # Followed for 10 (sold), 20 (open), 30 (sold) and 40 days (open): 3/4 are unsold after 10 days, half of those after 30.
    end = dt.date(2025, 3, 1)
    listed = [("a", 40), ("b", 20), ("c", 40), ("d", 40), ("late", -5)]
    listings = spark.createDataFrame([(k, "2025-01", end - dt.timedelta(n), "A") for k, n in listed],
                                     "ListingKey string, extract_month string, ListingContractDate date, CountyOrParish string")
    closed = spark.createDataFrame([("a", end - dt.timedelta(30)), ("c", end - dt.timedelta(10)), ("d", end + dt.timedelta(1)), ("c", end - dt.timedelta(50))],
                                   "ListingKey string, CloseDate date")
    rows = supply.unsold_share(listings, closed, end).orderBy("days").collect()
    assert [(r.days, r.followed, r.sold, r.unsold_share) for r in rows] == [(10, 4, 1, 0.75), (30, 2, 1, 0.375)]


def test_stock_equals_a_count_per_month(spark):
    homes = spark.createDataFrame([("a", "A", dt.date(2025, 1, 5), dt.date(2025, 4, 30)), ("b", "A", dt.date(2025, 2, 1), dt.date(2025, 2, 9)),
                                   ("c", "A", dt.date(2025, 5, 31), None)], "ListingKey string, CountyOrParish string, entered date, left date")
    sales = spark.createDataFrame([("a", "A", "2025-04"), ("a", "A", "2025-04"), ("z", "B", "2025-01")], "ListingKey string, CountyOrParish string, YrMo string")
    rows = supply.monthly_supply(homes, sales, "2025-06").orderBy("CountyOrParish", "month").collect()
    assert [(r.CountyOrParish, r.month[-1], r.new_listings, r.homes_for_sale, r.sales, r.months_of_supply) for r in rows] == [
        ("A", "1", 1, 1, 0, None), ("A", "2", 1, 1, 0, None), ("A", "3", 0, 1, 0, None), ("A", "4", 0, 0, 1, 0.0), ("A", "5", 1, 1, 0, None),
        ("A", "6", 0, 1, 0, None), ("B", "1", 0, 0, 1, 0.0)]
