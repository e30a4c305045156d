"""Laws for the queries whose answer is a range or a labelling, checked on the stored tables."""

import math
import os
from bisect import bisect_left, bisect_right

import pytest
from homestat.plans import market_queries as mq
from homestat.plans import stages


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.01")


def _rank_ok(sorted_vals, value, position, n):
    lo, hi = bisect_left(sorted_vals, value) + 1, bisect_right(sorted_vals, value)
    return value in sorted_vals and (abs(lo - position) <= 0.01 * n or abs(hi - position) <= 0.01 * n
                                     or lo <= position <= hi)


def test_micro_neighborhood_laws(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    rows = mq.micro_neighborhoods(spark, root).collect()
    assert len(rows) == stages.engineer_sales(spark, root).count()
    groups = {}
    for r in rows:
        if r["Latitude"] is None or r["Longitude"] is None:
            assert r["Micro_Neighborhood_ID"] is None
            continue
        groups.setdefault(r["Micro_Neighborhood_ID"], []).append((r["Latitude"], r["Longitude"]))
    distinct_points = {p for pts in groups.values() for p in pts}
    assert len(groups) <= min(500, len(distinct_points))
    assert all(0 <= int(k) < 500 for k in groups)
    centres = {k: (sum(p[0] for p in v) / len(v), sum(p[1] for p in v) / len(v)) for k, v in groups.items()}
    label_of_point = {}
    for k, pts in groups.items():
        for p in pts:
            own = (p[0] - centres[k][0]) ** 2 + (p[1] - centres[k][1]) ** 2
            assert all(own <= (p[0] - c[0]) ** 2 + (p[1] - c[1]) ** 2 + 1e-9 for c in centres.values())
            label_of_point.setdefault(p, set()).add(k)
    assert all(len(v) == 1 for v in label_of_point.values())


def test_spatial_momentum_is_the_panel_lag_and_preview_is_in_key_order(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    rows = mq.spatial_features(spark, root).collect()
    panel = {}
    for r in rows:
        if r["Micro_Neighborhood_ID"] is not None and r["YrMo"] is not None:
            panel.setdefault((r["Micro_Neighborhood_ID"], r["YrMo"]), []).append(r["Price_Per_SqFt"])
    means = {k: (sum(v for v in vs if v is not None) / len([v for v in vs if v is not None])
                 if any(v is not None for v in vs) else None) for k, vs in panel.items()}
    for r in rows:
        label, month = r["Micro_Neighborhood_ID"], r["YrMo"]
        if label is None or month is None:
            assert r["Price_Momentum_Lag1"] is None
            continue
        earlier = sorted(m for (lab, m) in means if lab == label and m < month)
        expected = means[(label, earlier[-1])] if earlier else None
        assert (expected is None and r["Price_Momentum_Lag1"] is None) or math.isclose(
            r["Price_Momentum_Lag1"], expected, rel_tol=1e-9)
    preview = mq.spatial_preview(spark, root).collect()
    keys = sorted((r["ListingKey"], r["extract_month"]) for r in rows)[:5]
    assert [r["ListingKey"] for r in preview] == [k[0] for k in keys]
