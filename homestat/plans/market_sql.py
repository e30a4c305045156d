"""Reference SQL of the analysis queries, in the DuckDB dialect.

Each constant states what one query returns, written independently of the
Spark code, over the stored tables registered as views under their names.
The tests run both and compare. The shared steps (typed history, monthly
rates, enrichment, cleaning, engineering) are common table expressions
that the query constants build on.
"""

# Strict text rules: an ISO date with an optional time of day, and a plain decimal number.
_DATE = ("CASE WHEN regexp_full_match(trim({c}), "
         "'\\d{{4}}-\\d{{2}}-\\d{{2}}(T\\d{{2}}:\\d{{2}}(:\\d{{2}}(\\.\\d+)?)?(Z|[+-]\\d{{2}}(:?\\d{{2}})?)?)?') "
         "THEN CAST(try_strptime(substr(trim({c}), 1, 10), '%Y-%m-%d') AS DATE) END")
_NUM = ("CASE WHEN regexp_full_match(trim({c}), '[+-]?[0-9]+(\\.[0-9]+)?') "
        "THEN CAST(trim({c}) AS DOUBLE) END")


def _typed_history(table: str) -> str:
    dates = ", ".join(f"{_DATE.format(c=c)} AS {c}" for c in
                      ["ListingContractDate", "PurchaseContractDate", "CloseDate", "ContractStatusChangeDate"])
    nums = ", ".join(f"{_NUM.format(c=c)} AS {c}" for c in
                     ["ClosePrice", "LivingArea", "DaysOnMarket", "BedroomsTotal", "BathroomsTotalInteger"])
    return (f"SELECT * REPLACE ({dates}, {nums}) FROM {table}")


TYPED_SOLD_HISTORY_SQL = _typed_history("sold_records")
TYPED_LISTING_HISTORY_SQL = _typed_history("listing_records")

RATE_SERIES_SQL = (
    "SELECT CAST(observation_date AS DATE) AS date, "
    + _NUM.format(c="rate_value") + " AS rate_30yr_fixed FROM mortgage_rates")

MONTHLY_RATES_SQL = (
    "SELECT strftime(date, '%Y-%m') AS year_month, avg(rate_30yr_fixed) AS rate_30yr_fixed "
    "FROM (" + RATE_SERIES_SQL + ") r WHERE date IS NOT NULL AND rate_30yr_fixed IS NOT NULL GROUP BY 1")

_ENRICHED_SALES = (
    "SELECT s.*, m.rate_30yr_fixed FROM (SELECT *, strftime(CloseDate, '%Y-%m') AS year_month FROM ("
    + TYPED_SOLD_HISTORY_SQL + ") h WHERE PropertyType = 'Residential') s "
    "LEFT JOIN (" + MONTHLY_RATES_SQL + ") m ON s.year_month = m.year_month")

_ENRICHED_LISTINGS = (
    "SELECT s.*, m.rate_30yr_fixed FROM (SELECT *, strftime(ListingContractDate, '%Y-%m') AS year_month FROM ("
    + TYPED_LISTING_HISTORY_SQL + ") h WHERE PropertyType = 'Residential') s "
    "LEFT JOIN (" + MONTHLY_RATES_SQL + ") m ON s.year_month = m.year_month")

_FLAGS = (
    "coalesce(ClosePrice <= 0 OR LivingArea <= 0 OR DaysOnMarket < 0 OR BedroomsTotal < 0 "
    "OR BathroomsTotalInteger < 0, false) AS invalid_numeric_flag, "
    "coalesce(ListingContractDate > CloseDate, false) AS listing_after_close_flag, "
    "coalesce(PurchaseContractDate > CloseDate, false) AS purchase_after_close_flag, "
    "coalesce(ListingContractDate > PurchaseContractDate, false) AS negative_timeline_flag, "
    "coalesce(Latitude IS NULL OR Longitude IS NULL, false) AS missing_coord_flag, "
    "coalesce(Latitude = 0 OR Longitude = 0, false) AS zero_coord_flag, "
    "coalesce(Longitude > 0, false) AS positive_lon_flag, "
    "coalesce(Latitude < 32 OR Latitude > 43 OR Longitude < -125 OR Longitude > -114, false) AS out_of_state_flag")

_FLAG_NAMES = ["invalid_numeric_flag", "listing_after_close_flag", "purchase_after_close_flag",
               "negative_timeline_flag", "missing_coord_flag", "zero_coord_flag", "positive_lon_flag",
               "out_of_state_flag"]

_PRELUDE = (
    "WITH enriched AS (" + _ENRICHED_SALES + "), "
    "enriched_listings AS (" + _ENRICHED_LISTINGS + "), "
    "flagged AS (SELECT *, " + _FLAGS + " FROM enriched), "
    "clean AS (SELECT * EXCLUDE (" + ", ".join(_FLAG_NAMES) + ") FROM flagged WHERE NOT ("
    + " OR ".join(_FLAG_NAMES) + ")), "
    "engineered AS (SELECT *, ClosePrice / nullif(OriginalListPrice, 0) AS Price_Ratio, "
    "ClosePrice / nullif(LivingArea, 0) AS Price_Per_SqFt, "
    "CAST(PurchaseContractDate - ListingContractDate AS INTEGER) AS Listing_to_Contract_Days, "
    "CAST(CloseDate - PurchaseContractDate AS INTEGER) AS Contract_to_Close_Days, "
    "strftime(CloseDate, '%Y-%m') AS YrMo FROM clean), "
    "fences AS (SELECT quantile_cont(ClosePrice, 0.25) AS p1, quantile_cont(ClosePrice, 0.75) AS p3, "
    "quantile_cont(LivingArea, 0.25) AS a1, quantile_cont(LivingArea, 0.75) AS a3, "
    "quantile_cont(DaysOnMarket, 0.25) AS d1, quantile_cont(DaysOnMarket, 0.75) AS d3 FROM engineered), "
    "screened AS (SELECT e.*, "
    "coalesce(e.ClosePrice < p1 - 1.5 * (p3 - p1) OR e.ClosePrice > p3 + 1.5 * (p3 - p1), false) "
    "AS ClosePrice_Outlier_Flag, "
    "coalesce(e.LivingArea < a1 - 1.5 * (a3 - a1) OR e.LivingArea > a3 + 1.5 * (a3 - a1), false) "
    "AS LivingArea_Outlier_Flag, "
    "coalesce(e.DaysOnMarket < d1 - 1.5 * (d3 - d1) OR e.DaysOnMarket > d3 + 1.5 * (d3 - d1), false) "
    "AS DaysOnMarket_Outlier_Flag FROM engineered e, fences), "
    "filtered AS (SELECT * FROM screened WHERE NOT (ClosePrice_Outlier_Flag OR LivingArea_Outlier_Flag "
    "OR DaysOnMarket_Outlier_Flag)), "
    "county_panel AS (SELECT CountyOrParish, YrMo, avg(Price_Per_SqFt) AS Price_Per_SqFt FROM engineered "
    "WHERE CountyOrParish IS NOT NULL AND YrMo IS NOT NULL GROUP BY 1, 2), "
    "county_momentum AS (SELECT *, lag(Price_Per_SqFt) OVER (PARTITION BY CountyOrParish ORDER BY YrMo) "
    "AS Price_Momentum_Lag1 FROM county_panel) ")


def _round2(x: str) -> str:
    return f"round_even(({x}) * 100, 0) / 100"


def _summary(source: str, by: str) -> str:
    return (_PRELUDE + f"SELECT {by}, " + ", ".join(
        f"{_round2(f'avg({m})')} AS {m}" for m in
        ["ClosePrice", "Price_Per_SqFt", "Price_Ratio", "Listing_to_Contract_Days"])
        + f" FROM {source} WHERE {by} IS NOT NULL GROUP BY {by}")


_KEY = "ListingKey, extract_month"

LOAD_SOLD_HISTORY_SQL = (
    f"SELECT {_KEY}, ListingContractDate, PurchaseContractDate, CloseDate, ContractStatusChangeDate, "
    "ClosePrice, LivingArea, DaysOnMarket, BedroomsTotal, BathroomsTotalInteger FROM ("
    + TYPED_SOLD_HISTORY_SQL + ") h")
LOAD_LISTING_HISTORY_SQL = LOAD_SOLD_HISTORY_SQL.replace(TYPED_SOLD_HISTORY_SQL, TYPED_LISTING_HISTORY_SQL)
COERCE_DATES_SQL = (
    f"SELECT {_KEY}, ListingContractDate, PurchaseContractDate, CloseDate, ContractStatusChangeDate FROM ("
    + TYPED_SOLD_HISTORY_SQL + ") h")
COERCE_NUMERICS_SQL = (
    f"SELECT {_KEY}, ClosePrice, LivingArea, DaysOnMarket, BedroomsTotal, BathroomsTotalInteger FROM ("
    + TYPED_SOLD_HISTORY_SQL + ") h")
READ_RATE_SERIES_SQL = RATE_SERIES_SQL
RESIDENTIAL_SALES_SQL = f"SELECT {_KEY}, PropertyType FROM sold_records WHERE PropertyType = 'Residential'"
CLOSED_IN_MONTH_SQL = (
    f"SELECT {_KEY}, CloseDate FROM (" + TYPED_SOLD_HISTORY_SQL + ") h WHERE MlsStatus = 'Closed' "
    "AND CloseDate >= DATE '2026-02-01' AND CloseDate < DATE '2026-03-01'")
LISTED_IN_MONTH_SQL = (
    f"SELECT {_KEY}, MlsStatus, ListingContractDate FROM (" + TYPED_LISTING_HISTORY_SQL + ") h "
    "WHERE ListingContractDate >= DATE '2026-04-01' AND ListingContractDate < DATE '2026-05-01'")
EXPORT_MONTH_COUNTS_SQL = (
    "SELECT 'sold' AS dataset, extract_month, CAST(count(*) AS BIGINT) AS rows, "
    "CAST(count(DISTINCT ListingKey) AS BIGINT) AS distinct_keys FROM sold_records GROUP BY extract_month "
    "UNION ALL SELECT 'listing', extract_month, CAST(count(*) AS BIGINT), CAST(count(DISTINCT ListingKey) AS BIGINT) "
    "FROM listing_records GROUP BY extract_month")
REPEATED_EXPORT_RECORDS_SQL = (
    "WITH copies AS (SELECT *, count(*) AS n FROM sold_records GROUP BY ALL) "
    "SELECT ListingKey, CAST(sum(n) AS BIGINT) AS rows, CAST(count(DISTINCT extract_month) AS BIGINT) AS months, "
    "CAST(sum(CASE WHEN n > 1 THEN n ELSE 0 END) AS BIGINT) AS identical_rows FROM copies "
    "GROUP BY ListingKey HAVING sum(n) > 1")

MONTHLY_RATES_QUERY_SQL = MONTHLY_RATES_SQL
ENRICH_SALES_SQL = _PRELUDE + f"SELECT {_KEY}, CloseDate, year_month, rate_30yr_fixed FROM enriched"
ENRICH_LISTINGS_SQL = (_PRELUDE + f"SELECT {_KEY}, ListingContractDate, year_month, rate_30yr_fixed "
                       "FROM enriched_listings")
RATE_COVERAGE_SQL = (
    _PRELUDE + "SELECT 'sales' AS dataset, CAST(count(*) AS BIGINT) AS rows, "
    "CAST(count(*) FILTER (WHERE rate_30yr_fixed IS NULL) AS BIGINT) AS rows_without_rate FROM enriched "
    "UNION ALL SELECT 'listings', CAST(count(*) AS BIGINT), "
    "CAST(count(*) FILTER (WHERE rate_30yr_fixed IS NULL) AS BIGINT) FROM enriched_listings")
LISTINGS_BY_COUNTY_MONTH_SQL = (
    _PRELUDE + "SELECT CountyOrParish, year_month, CAST(count(*) AS BIGINT) AS listings, "
    "any_value(rate_30yr_fixed) AS rate_30yr_fixed FROM enriched_listings "
    "WHERE CountyOrParish IS NOT NULL AND year_month IS NOT NULL GROUP BY 1, 2")

QUALITY_FLAGS_SQL = (_PRELUDE + f"SELECT {_KEY}, " + ", ".join(_FLAG_NAMES) + ", ("
                     + " OR ".join(_FLAG_NAMES) + ") AS any_flag FROM flagged")
INVALID_NUMERIC_FLAGS_SQL = _PRELUDE + f"SELECT {_KEY}, invalid_numeric_flag FROM flagged"
TIMELINE_FLAGS_SQL = (_PRELUDE + f"SELECT {_KEY}, listing_after_close_flag, purchase_after_close_flag, "
                      "negative_timeline_flag FROM flagged")
COORDINATE_FLAGS_SQL = (_PRELUDE + f"SELECT {_KEY}, missing_coord_flag, zero_coord_flag, positive_lon_flag, "
                        "out_of_state_flag FROM flagged")
QUALITY_FLAG_COUNTS_SQL = (_PRELUDE + " UNION ALL ".join(
    f"SELECT '{f}' AS flag, CAST(count(*) FILTER (WHERE {f}) AS BIGINT) AS rows FROM flagged"
    for f in _FLAG_NAMES))


def _row_report(before: str, after: str) -> str:
    return (_PRELUDE + f"SELECT b AS rows_before, a AS rows_after, b - a AS rows_removed, "
            f"CASE WHEN b > 0 THEN {_round2('(b - a) / b * 100')} END AS percent_removed FROM "
            f"(SELECT CAST((SELECT count(*) FROM {before}) AS BIGINT) AS b, "
            f"CAST((SELECT count(*) FROM {after}) AS BIGINT) AS a) t")


CLEANING_ROW_REPORT_SQL = _row_report("flagged", "clean")
CLEAN_SALES_SQL = (
    _PRELUDE + f"SELECT {_KEY}, PropertyType, CountyOrParish, ListingContractDate, PurchaseContractDate, "
    "CloseDate, ClosePrice, OriginalListPrice, LivingArea, DaysOnMarket, BedroomsTotal, BathroomsTotalInteger, "
    "Latitude, Longitude, year_month, rate_30yr_fixed FROM clean")

COUNTY_MARKET_SUMMARY_SQL = _summary("engineered", "CountyOrParish")
PROPERTY_TYPE_SUMMARY_SQL = _summary("engineered", "PropertyType")
SCREENED_COUNTY_SUMMARY_SQL = _summary("filtered", "CountyOrParish")
SAMPLE_COUNTY_SUMMARIES_SQL = (
    "SELECT * FROM (" + COUNTY_MARKET_SUMMARY_SQL + ") s ORDER BY md5('42:' || CountyOrParish) LIMIT 5")
ENGINEER_SALES_SQL = (
    _PRELUDE + f"SELECT {_KEY}, CountyOrParish, CloseDate, ClosePrice, OriginalListPrice, LivingArea, DaysOnMarket, Price_Ratio, "
    "Price_Per_SqFt, CAST(year(CloseDate) AS INTEGER) AS Year, CAST(month(CloseDate) AS INTEGER) AS Month, YrMo, "
    "Listing_to_Contract_Days, Contract_to_Close_Days FROM engineered")
SAMPLE_ENGINEERED_SALES_SQL = (
    _PRELUDE + f"SELECT {_KEY}, ClosePrice, OriginalListPrice, Price_Ratio, Price_Per_SqFt, YrMo, "
    "Listing_to_Contract_Days, Contract_to_Close_Days FROM engineered "
    "ORDER BY md5('42:' || ListingKey || ':' || extract_month), ListingKey, extract_month LIMIT 5")
MONTHLY_RATE_PRICE_PANEL_SQL = (
    _PRELUDE + ", m AS (" + MONTHLY_RATES_SQL + ") SELECT e.YrMo, CAST(count(*) AS BIGINT) AS sales, "
    + _round2("avg(e.ClosePrice)") + " AS ClosePrice, " + _round2("avg(e.Price_Per_SqFt)")
    + " AS Price_Per_SqFt, any_value(m.rate_30yr_fixed) AS rate_30yr_fixed "
    "FROM engineered e LEFT JOIN m ON e.YrMo = m.year_month WHERE e.YrMo IS NOT NULL GROUP BY e.YrMo")


def _fences(approx: bool = False) -> str:
    return (_PRELUDE + " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, q1, q3, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper "
        f"FROM (SELECT quantile_cont({c}, 0.25) AS q1, quantile_cont({c}, 0.75) AS q3 FROM engineered) t"
        for c in ["ClosePrice", "LivingArea", "DaysOnMarket"]))


IQR_FENCES_SQL = _fences()
COLUMN_MEDIANS_SQL = (_PRELUDE + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST(median({c}) AS DOUBLE) AS median FROM engineered"
    for c in ["ClosePrice", "LivingArea", "DaysOnMarket"]))

_OUTLIER_VIEW = (f"{_KEY}, ClosePrice, LivingArea, DaysOnMarket, ClosePrice_Outlier_Flag, "
                 "LivingArea_Outlier_Flag, DaysOnMarket_Outlier_Flag")
SCREEN_OUTLIERS_SQL = _PRELUDE + f"SELECT {_OUTLIER_VIEW} FROM screened"
OUTLIER_FILTERED_SALES_SQL = _PRELUDE + f"SELECT {_OUTLIER_VIEW} FROM filtered"
OUTLIER_FLAG_COUNTS_SQL = (_PRELUDE + " UNION ALL ".join(
    f"SELECT '{f}' AS flag, CAST(count(*) FILTER (WHERE {f}) AS BIGINT) AS rows FROM screened"
    for f in ["ClosePrice_Outlier_Flag", "LivingArea_Outlier_Flag", "DaysOnMarket_Outlier_Flag"]))
OUTLIER_ROW_REPORT_SQL = _row_report("screened", "filtered")
MEDIAN_SHIFT_REPORT_SQL = (_PRELUDE + ", shift AS (" + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, (SELECT CAST(median({c}) AS DOUBLE) FROM screened) AS median_before, "
    f"(SELECT CAST(median({c}) AS DOUBLE) FROM filtered) AS median_after"
    for c in ["ClosePrice", "LivingArea", "DaysOnMarket"]) + ") "
    "SELECT column_name, median_before, median_after, pct_change, "
    "CAST(pct_change AS VARCHAR) || '%' AS pct_label FROM (SELECT *, CASE WHEN median_before <> 0 THEN "
    + _round2("(median_after - median_before) / median_before * 100") + " END AS pct_change FROM shift) s")

_ANCHORS = [(37.7749, -122.4194), (36.6002, -121.8947), (34.4208, -119.6982),
            (34.0195, -118.4912), (32.7157, -117.1611)]
COAST_DISTANCE_SQL = (
    "WITH h AS (SELECT ListingKey, extract_month, Latitude, Longitude, " + ", ".join(
        f"pow(sin((radians({a}) - radians(Latitude)) / 2), 2) + cos(radians(Latitude)) * cos(radians({a})) "
        f"* pow(sin((radians({o}) - radians(Longitude)) / 2), 2) AS a{i}" for i, (a, o) in enumerate(_ANCHORS))
    + " FROM sold_records) SELECT ListingKey, extract_month, Latitude, Longitude, CASE WHEN Latitude IS NOT NULL "
    "AND Longitude IS NOT NULL THEN " + _round2("least(" + ", ".join(
        f"2 * asin(sqrt(CASE WHEN a{i} > 1 THEN 1 ELSE a{i} END)) * 3956" for i in range(len(_ANCHORS))) + ")")
    + " END AS Distance_to_Coast_Miles FROM h")
COUNTY_MONTHLY_PRICE_SQL = _PRELUDE + "SELECT * FROM county_panel"
COUNTY_PRICE_MOMENTUM_SQL = _PRELUDE + "SELECT * FROM county_momentum ORDER BY CountyOrParish, YrMo"
COUNTY_MOMENTUM_JOIN_SQL = (
    _PRELUDE + "SELECT e.ListingKey, e.extract_month, e.CountyOrParish, e.YrMo, m.Price_Momentum_Lag1 "
    "FROM engineered e LEFT JOIN county_momentum m ON e.CountyOrParish = m.CountyOrParish AND e.YrMo = m.YrMo")

SAVE_AND_RELOAD_STAGE_SQL = (
    _PRELUDE + f"SELECT {_KEY}, UnparsedAddress, SubdivisionName, City, ClosePrice, CloseDate, Latitude FROM clean")

LISTING_SALE_OUTCOMES_SQL = (
    _PRELUDE + ", closes AS (SELECT DISTINCT ListingKey, CloseDate FROM (" + TYPED_SOLD_HISTORY_SQL
    + ") h WHERE MlsStatus = 'Closed' AND CloseDate IS NOT NULL), "
    "j AS (SELECT *, first_close IS NOT NULL AS is_sold FROM (SELECT l.*, (SELECT min(c.CloseDate) FROM closes c "
    "WHERE c.ListingKey = l.ListingKey AND c.CloseDate >= l.ListingContractDate) AS first_close "
    "FROM enriched_listings l WHERE l.CountyOrParish IS NOT NULL AND l.year_month IS NOT NULL) y) "
    "SELECT CountyOrParish, year_month, CAST(count(*) AS BIGINT) AS listings, "
    "CAST(count(*) FILTER (WHERE is_sold) AS BIGINT) AS sold, "
    + _round2("count(*) FILTER (WHERE is_sold) / count(*) * 100") + " AS sale_rate, "
    + _round2("avg(CASE WHEN is_sold THEN CAST(first_close - ListingContractDate AS INTEGER) END)")
    + " AS mean_days_to_close FROM j GROUP BY 1, 2")

COAST_DISTANCE_BANDS_SQL = (
    _PRELUDE + ", d AS (SELECT *, " + _round2(
        "least(" + ", ".join(
            f"2 * asin(sqrt(CASE WHEN a{i} > 1 THEN 1 ELSE a{i} END)) * 3956" for i in range(len(_ANCHORS))) + ")")
    + " AS dist FROM (SELECT *, " + ", ".join(
        f"pow(sin((radians({a}) - radians(Latitude)) / 2), 2) + cos(radians(Latitude)) * cos(radians({a})) "
        f"* pow(sin((radians({o}) - radians(Longitude)) / 2), 2) AS a{i}" for i, (a, o) in enumerate(_ANCHORS))
    + " FROM engineered WHERE Latitude IS NOT NULL AND Longitude IS NOT NULL) x) "
    "SELECT CASE WHEN dist < 5 THEN '0-5' WHEN dist < 10 THEN '5-10' WHEN dist < 25 THEN '10-25' "
    "WHEN dist < 50 THEN '25-50' WHEN dist < 100 THEN '50-100' ELSE '100+' END AS distance_band, "
    "CAST(count(*) AS BIGINT) AS sales, " + _round2("avg(ClosePrice)") + " AS ClosePrice, "
    + _round2("avg(Price_Per_SqFt)") + " AS Price_Per_SqFt, " + _round2("avg(Listing_to_Contract_Days)")
    + " AS Listing_to_Contract_Days FROM d GROUP BY 1")

LISTING_QUALITY_FLAGS_SQL = (
    _PRELUDE + f"SELECT {_KEY}, " + ", ".join(_FLAG_NAMES) + ", (" + " OR ".join(_FLAG_NAMES)
    + ") AS any_flag FROM (SELECT *, " + _FLAGS + " FROM enriched_listings) f")

COUNTY_QUARTER_TREND_SQL = (
    _PRELUDE + ", q AS (SELECT CountyOrParish, date_trunc('quarter', CloseDate) AS start, count(*) AS sales, "
    "avg(Price_Per_SqFt) AS price FROM engineered WHERE CountyOrParish IS NOT NULL AND CloseDate IS NOT NULL GROUP BY 1, 2) "
    "SELECT q.CountyOrParish, strftime(q.start, '%Y') || '-Q' || quarter(q.start) AS quarter, q.sales, "
    "q.price AS Price_Per_SqFt, b.price AS Price_Per_SqFt_Year_Ago, (q.price - b.price) / b.price * 100 AS change_percent "
    "FROM q LEFT JOIN q b ON b.CountyOrParish = q.CountyOrParish AND b.start = q.start - INTERVAL 1 YEAR")


def _payment(rate: str) -> str:
    return (f"avg(0.8 * ClosePrice * CASE WHEN {rate} = 0 THEN 1 / 360 "
            f"ELSE {rate} / 1200 / (1 - pow(1 + {rate} / 1200, -360)) END)")


BUYER_PAYMENT_TREND_SQL = (
    _PRELUDE + ", m AS (" + MONTHLY_RATES_SQL + ") SELECT CountyOrParish, YrMo, count(*) AS sales, "
    + _payment("e.rate_30yr_fixed") + " AS monthly_payment, " + _payment("m.rate_30yr_fixed")
    + " AS payment_at_last_years_rate FROM engineered e LEFT JOIN m "
    "ON m.year_month = strftime(e.CloseDate - INTERVAL 1 YEAR, '%Y-%m') WHERE CountyOrParish IS NOT NULL "
    "AND YrMo IS NOT NULL AND ClosePrice IS NOT NULL AND e.rate_30yr_fixed IS NOT NULL GROUP BY 1, 2")

OFFICE_MARKET_SHARE_SQL = (
    _PRELUDE + ", sales AS (SELECT *, year(CloseDate) AS Year FROM engineered WHERE CountyOrParish IS NOT NULL "
    "AND CloseDate IS NOT NULL AND ClosePrice IS NOT NULL), "
    "sides AS (SELECT CountyOrParish, Year, ListOfficeName AS office, 1 AS l, 0 AS b, ClosePrice FROM sales "
    "UNION ALL SELECT CountyOrParish, Year, BuyerOfficeName, 0, 1, ClosePrice FROM sales), "
    "o AS (SELECT CountyOrParish, Year, office, sum(l) AS listing_sides, sum(b) AS buyer_sides, sum(ClosePrice) AS volume "
    "FROM sides WHERE office IS NOT NULL GROUP BY 1, 2, 3) "
    "SELECT *, volume / (SELECT sum(volume) FROM o t WHERE t.CountyOrParish = o.CountyOrParish AND t.Year = o.Year) * 100 "
    "AS share_percent, 1 + (SELECT count(*) FROM o t WHERE t.CountyOrParish = o.CountyOrParish AND t.Year = o.Year "
    "AND t.volume > o.volume) AS volume_rank FROM o")

CURRENT_SOLD_RECORDS_SQL = (
    "WITH h AS (" + TYPED_SOLD_HISTORY_SQL + "), r AS (SELECT *, count(*) OVER k AS exported_rows, "
    "coalesce(min(ClosePrice) OVER k < max(ClosePrice) OVER k, false) AS price_changed, row_number() OVER ("
    "PARTITION BY ListingKey ORDER BY extract_month DESC, ContractStatusChangeDate DESC NULLS LAST, "
    "CloseDate DESC NULLS LAST, ClosePrice DESC NULLS LAST) AS place FROM h WINDOW k AS (PARTITION BY ListingKey)) "
    "SELECT ListingKey, extract_month, ContractStatusChangeDate, CloseDate, ClosePrice, exported_rows, price_changed "
    "FROM r WHERE place = 1")
