"""Reference SQL of the valuation and supply queries, in the DuckDB dialect.

Written independently of the Spark code over the stored tables registered as
views; the tests run both and compare.
"""

from homestat.plans.market_sql import _PRELUDE, RATE_SERIES_SQL, _FLAG_NAMES, _FLAGS

_MILES = ("2 * 3956 * asin(sqrt(least(1, pow(sin((radians(s.Latitude) - radians(l.Latitude)) / 2), 2) + cos(radians(l.Latitude)) "
          "* cos(radians(s.Latitude)) * pow(sin((radians(s.Longitude) - radians(l.Longitude)) / 2), 2))))")

COMPARABLE_SALES_SQL = (
    _PRELUDE + ", l AS (SELECT *, row_number() OVER () AS id FROM (SELECT *, " + _FLAGS + " FROM enriched_listings) f "
    "WHERE MlsStatus = 'Active' AND ListingContractDate IS NOT NULL AND NOT (" + " OR ".join(_FLAG_NAMES) + ")), "
    "near AS (SELECT l.id, s.ListingKey AS sale, s.Price_Per_SqFt AS price, " + _MILES + " AS miles, s.extract_month AS exported "
    "FROM l JOIN engineered s ON s.ListingKey <> l.ListingKey AND s.Price_Per_SqFt IS NOT NULL AND s.CloseDate < l.ListingContractDate "
    "AND s.CloseDate >= l.ListingContractDate - 365 AND abs(s.Latitude - l.Latitude) < 0.08 AND " + _MILES + " <= 5), "
    "one AS (SELECT * FROM near QUALIFY row_number() OVER (PARTITION BY id, sale ORDER BY exported DESC, price DESC, miles) = 1), "
    "five AS (SELECT * FROM one QUALIFY row_number() OVER (PARTITION BY id ORDER BY miles, sale) <= 5), "
    "c AS (SELECT id, list(sale ORDER BY miles, sale) AS keys, avg(price) AS price FROM five GROUP BY id) "
    "SELECT l.ListingKey, l.extract_month, coalesce(c.keys, []) AS comparable_keys, c.price AS comparable_price_per_sqft, "
    "c.price * l.LivingArea AS estimated_price FROM l LEFT JOIN c ON c.id = l.id")

PRICE_HOT_SPOTS_SQL = (
    _PRELUDE + ", c AS (SELECT CAST(floor(16 * Latitude) AS INTEGER) AS cell_row, CAST(floor(16 * Longitude) AS INTEGER) AS cell_column, "
    "count(*) AS sales, avg(Price_Per_SqFt) AS x FROM engineered WHERE Price_Per_SqFt IS NOT NULL GROUP BY 1, 2), "
    "g AS (SELECT CAST(count(*) AS DOUBLE) AS n, avg(x) AS m, stddev_pop(x) AS s FROM c), "
    "a AS (SELECT c.cell_row, c.cell_column, count(*) AS w, sum(o.x) AS t FROM c JOIN c o ON abs(c.cell_row - o.cell_row) <= 1 "
    "AND abs(c.cell_column - o.cell_column) <= 1 GROUP BY 1, 2), "
    "z AS (SELECT c.*, CASE WHEN s > 0 AND w < n THEN (t - w * m) / (s * sqrt((n * w - w * w) / (n - 1))) END AS score "
    "FROM c JOIN a USING (cell_row, cell_column), g) SELECT cell_row, cell_column, sales, x AS Price_Per_SqFt, score, "
    "CASE WHEN score >= 1.96 THEN 'hot' WHEN score <= -1.96 THEN 'cold' ELSE 'none' END AS spot FROM z")

CONTRACT_DATE_RATES_SQL = (
    _PRELUDE + ", r AS (SELECT * FROM (" + RATE_SERIES_SQL + ") x WHERE rate_30yr_fixed IS NOT NULL) "
    "SELECT e.ListingKey, e.extract_month, e.PurchaseContractDate, e.CloseDate, c.date AS contract_rate_date, "
    "c.rate_30yr_fixed AS rate_at_contract, d.rate_30yr_fixed AS rate_at_close, d.rate_30yr_fixed - c.rate_30yr_fixed AS rate_change "
    "FROM engineered e ASOF LEFT JOIN r c ON e.PurchaseContractDate >= c.date ASOF LEFT JOIN r d ON e.CloseDate >= d.date")

COUNTY_HOUSING_SUPPLY_SQL = (
    _PRELUDE + ", a AS (SELECT ListingKey, extract_month, MlsStatus, CountyOrParish, ListingContractDate, PurchaseContractDate, CloseDate, "
    "ContractStatusChangeDate FROM enriched_listings UNION ALL SELECT ListingKey, extract_month, MlsStatus, CountyOrParish, "
    "ListingContractDate, PurchaseContractDate, CloseDate, ContractStatusChangeDate FROM enriched), "
    "e AS (SELECT ListingKey, min(ListingContractDate) AS entered, bool_or(MlsStatus = 'Active') AS active FROM a GROUP BY 1), "
    "d AS (SELECT ListingKey, unnest([PurchaseContractDate, CloseDate, ContractStatusChangeDate]) AS day FROM a WHERE MlsStatus <> 'Active'), "
    "x AS (SELECT e.ListingKey, min(d.day) AS gone FROM e JOIN d ON d.ListingKey = e.ListingKey AND d.day >= e.entered GROUP BY 1), "
    "c AS (SELECT ListingKey, CountyOrParish FROM a WHERE CountyOrParish IS NOT NULL "
    "QUALIFY row_number() OVER (PARTITION BY ListingKey ORDER BY extract_month DESC, CountyOrParish) = 1), "
    "h AS (SELECT c.CountyOrParish, e.entered, x.gone FROM e JOIN c USING (ListingKey) LEFT JOIN x USING (ListingKey) "
    "WHERE e.entered IS NOT NULL AND (x.gone IS NOT NULL OR e.active)), "
    "m AS (SELECT DISTINCT CAST(date_trunc('month', day) AS DATE) AS start FROM range(DATE '1990-01-01', DATE '2026-06-02', INTERVAL 1 MONTH) t(day)), "
    "s AS (SELECT CountyOrParish, YrMo, count(DISTINCT ListingKey) AS sales FROM engineered WHERE CountyOrParish IS NOT NULL AND YrMo <= '2026-06' GROUP BY 1, 2), "
    "k AS (SELECT CountyOrParish FROM h UNION SELECT CountyOrParish FROM s), "
    "t AS (SELECT k.CountyOrParish, strftime(m.start, '%Y-%m') AS month, count(*) FILTER (WHERE h.entered >= m.start) AS new_listings, "
    "count(*) FILTER (WHERE h.entered IS NOT NULL AND (h.gone IS NULL OR h.gone >= m.start + INTERVAL 1 MONTH)) AS homes_for_sale "
    "FROM k JOIN m ON true LEFT JOIN h ON h.CountyOrParish = k.CountyOrParish AND h.entered < m.start + INTERVAL 1 MONTH GROUP BY 1, 2, m.start) "
    "SELECT t.CountyOrParish, t.month, t.new_listings, t.homes_for_sale, coalesce(s.sales, 0) AS sales, t.homes_for_sale / s.sales AS months_of_supply "
    "FROM t LEFT JOIN s ON s.CountyOrParish = t.CountyOrParish AND s.YrMo = t.month WHERE t.new_listings + t.homes_for_sale + coalesce(s.sales, 0) > 0")

TIME_TO_SALE_CURVE_SQL = (
    _PRELUDE + ", h AS (SELECT ListingKey, CountyOrParish, ListingContractDate AS listed FROM enriched_listings "
    "WHERE ListingContractDate IS NOT NULL AND CountyOrParish IS NOT NULL QUALIFY row_number() OVER (PARTITION BY ListingKey "
    "ORDER BY extract_month DESC, ListingContractDate DESC, CountyOrParish) = 1), "
    "c AS (SELECT h.*, (SELECT min(CloseDate) FROM enriched e WHERE e.ListingKey = h.ListingKey AND e.MlsStatus = 'Closed' "
    "AND e.CloseDate BETWEEN h.listed AND DATE '2026-06-30') AS closed FROM h WHERE listed <= DATE '2026-06-30'), "
    "d AS (SELECT CountyOrParish, CAST(coalesce(closed, DATE '2026-06-30') - listed AS INTEGER) AS days, closed IS NOT NULL AS is_sold FROM c), "
    "t AS (SELECT DISTINCT CountyOrParish, days FROM d WHERE is_sold), "
    "n AS (SELECT t.CountyOrParish, t.days, count(*) AS followed, count(*) FILTER (WHERE d.is_sold AND d.days = t.days) AS sold "
    "FROM t JOIN d ON d.CountyOrParish = t.CountyOrParish AND d.days >= t.days GROUP BY 1, 2) "
    "SELECT *, (SELECT product(1 - p.sold / p.followed) FROM n p WHERE p.CountyOrParish = n.CountyOrParish AND p.days <= n.days) AS unsold_share FROM n")
