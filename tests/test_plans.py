"""Physical-plan checks: no Python in the hot path, broadcast only where bounded, pruning at the scan."""

import datetime as dt
import os

from homestat.plans import market_queries as mq
from homestat.plans import stages
from homestat.sources import feed


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _sf(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_no_python_evaluation_in_query_plans(spark, data_dir):
    for q in [mq.county_market_summary, stages.clean_sales, mq.county_momentum_join, mq.coast_distance,
              mq.repeated_export_records]:
        plan = _plan(q(spark, _sf(data_dir)))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, q.__name__


def test_rate_join_is_a_broadcast_join(spark, data_dir):
    plan = _plan(stages.enrich_sales(spark, _sf(data_dir)))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_scan_reads_only_needed_columns_and_pushes_the_type_filter(spark, data_dir):
    df = mq.residential_sales(spark, _sf(data_dir))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(PropertyType), EqualTo(PropertyType,Residential)]" in plan
    read_schema = plan.split("ReadSchema: ")[1].split("\n")[0]
    assert read_schema.count(":") == 3


def test_page_bodies_fetched_once_are_parsed_once_and_stay_where_they_are(spark, scratch):
    columns = "page_id long, query_kind string, extract_month string, page_no int, fetched_at timestamp, http_status int, body string"
    pages = [(i // 2, "sold", "2026-02", 0, dt.datetime(2026, 3, 1 + i % 2), 200, '{"value": []}') for i in range(1, 9)]
    spark.createDataFrame(pages, columns).write.parquet(f"{scratch}/pages")
    plan = _plan(feed.page_records(feed.parse_pages(feed.latest_fetches(spark.read.parquet(f"{scratch}/pages")))))
    once, again = plan.split("Union")[1].split("Exchange")
    assert "Join" not in plan and once.count("getbit") and again.count("getbit")
    assert plan.count("from_json(StructField(page,StructType") == 1


def test_clean_sales_reads_the_history_once(spark, data_dir, monkeypatch):
    read = []
    monkeypatch.setattr(stages, "read_table", lambda s, root, name, real=stages.read_table: read.append(name) or real(s, root, name))
    mq.clean_sales(spark, _sf(data_dir))
    assert read.count("sold_records") == 1


def test_clustered_sales_are_read_back_instead_of_worked_out_again(spark, data_dir):
    for q in [mq.cluster_monthly_price, mq.cluster_price_momentum, mq.micro_neighborhoods]:
        files = q(spark, _sf(data_dir)).inputFiles()
        assert files and all("/located_sales/" in f for f in files), q.__name__
