"""Every query with reference SQL returns the rows the SQL states, over the stored tables."""

import os

import pytest

from homestat.plans import (feed_queries, feed_sql, market_queries, market_sql, supply_queries, trend_queries, upkeep_queries,
                            upkeep_sql, valuation_queries, valuation_sql)
from tests.compare import assert_same_rows, duckdb_rows

CASES = [(name.lower()[:-4], market_queries, market_sql) for name in dir(market_sql)
         if name.endswith("_SQL") and hasattr(market_queries, name.lower()[:-4])]
CASES += [(name.lower()[:-4], feed_queries, feed_sql) for name in dir(feed_sql)
          if name.endswith("_SQL") and hasattr(feed_queries, name.lower()[:-4])]
CASES += [(name.lower()[:-4], trend_queries, sqls) for sqls in (market_sql, feed_sql) for name in dir(sqls)
          if name.endswith("_SQL") and hasattr(trend_queries, name.lower()[:-4])]
CASES += [(name.lower()[:-4], queries, valuation_sql) for queries in (valuation_queries, supply_queries) for name in dir(valuation_sql)
          if name.endswith("_SQL") and hasattr(queries, name.lower()[:-4])]
CASES += [(name.lower()[:-4], upkeep_queries, upkeep_sql) for name in dir(upkeep_sql)
          if name.endswith("_SQL") and hasattr(upkeep_queries, name.lower()[:-4])]
CASES.append(("monthly_rates", market_queries, market_sql))
SLOW = {"extract_sold_month", "extract_listings_month", "backfill_sold_exports", "backfill_listing_exports",
        "refresh_sold_history"}


def _roots(data_dir):
    roots = [os.path.join(data_dir, "sf0.01")]
    odd = os.path.join(data_dir, "odd")
    if os.path.isdir(odd):
        roots.append(odd)
    return roots


@pytest.mark.parametrize("name,queries,sqls", CASES, ids=[c[0] for c in CASES])
def test_query_matches_reference_sql(spark, data_dir, name, queries, sqls):
    const = "MONTHLY_RATES_QUERY_SQL" if name == "monthly_rates" else name.upper() + "_SQL"
    roots = _roots(data_dir)[:1] if name in SLOW else _roots(data_dir)
    for root in roots:
        df = getattr(queries, name)(spark, root)
        cols, expected = duckdb_rows(root, getattr(sqls, const))
        assert df.columns == cols
        assert_same_rows([tuple(r) for r in df.collect()], expected, ordered=name.endswith("price_momentum"))
