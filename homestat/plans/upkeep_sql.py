"""Reference SQL of the upkeep queries, in the DuckDB dialect, written independently of the Spark code."""

from homestat import schema as S
from homestat.plans.feed_sql import _RECORDS
from homestat.plans.market_sql import _DATE, _FLAGS, _FLAG_NAMES, _NUM, _PRELUDE, TYPED_SOLD_HISTORY_SQL

HOME_RESALES_SQL = (
    _PRELUDE + ", latest AS (SELECT * FROM engineered QUALIFY row_number() OVER (PARTITION BY ListingKey ORDER BY extract_month DESC, "
    "CloseDate DESC NULLS LAST, ClosePrice DESC NULLS LAST, UnparsedAddress NULLS LAST) = 1), "
    "homes AS (SELECT *, trim(regexp_replace(lower(UnparsedAddress), '[ \\t\\r\\n]+', ' ', 'g')) AS home FROM latest), "
    "days AS (SELECT * FROM homes WHERE home <> '' AND CloseDate IS NOT NULL "
    "QUALIFY row_number() OVER (PARTITION BY home, CloseDate ORDER BY ListingKey) = 1), "
    "pairs AS (SELECT ListingKey, CloseDate, ClosePrice, lag(ListingKey) OVER w AS previous_key, "
    "lag(CloseDate) OVER w AS previous_close_date, lag(ClosePrice) OVER w AS previous_price FROM days "
    "WINDOW w AS (PARTITION BY home ORDER BY CloseDate)) "
    "SELECT *, CAST(CloseDate - previous_close_date AS INTEGER) AS days_between, "
    "(ClosePrice - previous_price) / previous_price * 100 AS gain_percent FROM pairs WHERE previous_key IS NOT NULL")

_CODE = "CASE WHEN regexp_matches(trim(PostalCode), '^[0-9]{5}') THEN left(trim(PostalCode), 5) END"

REPAIR_COORDINATES_SQL = (
    _PRELUDE + f", centres AS (SELECT {_CODE} AS code, avg(Latitude) AS lat, avg(Longitude) AS lon FROM clean GROUP BY 1), "
    "misplaced AS (SELECT *, coalesce(Latitude BETWEEN 32 AND 43 AND Longitude BETWEEN 114 AND 125, false) AS turned "
    "FROM flagged WHERE NOT (" + " OR ".join(_FLAG_NAMES[:4]) + ") AND (" + " OR ".join(_FLAG_NAMES[4:]) + ")) "
    "SELECT ListingKey, extract_month, PostalCode, CASE WHEN turned THEN Latitude ELSE lat END AS Latitude, "
    "CASE WHEN turned THEN -Longitude ELSE lon END AS Longitude, "
    "CASE WHEN turned THEN 'sign' WHEN lat IS NOT NULL THEN 'postal_code' ELSE 'none' END AS repair "
    f"FROM misplaced LEFT JOIN centres ON code = {_CODE}")


def _fill(kind: str, fields: list[str]) -> str:
    # NaN is empty in a number but an ordinary word in a text.
    counts = ", ".join(f"count(*) FILTER (WHERE trim(CAST({f} AS VARCHAR), chr(32) || chr(9) || chr(10) || chr(13)) <> '' "
                       f"AND NOT (typeof({f}) = 'DOUBLE' AND CAST({f} AS VARCHAR) = 'nan')) AS {f}" for f in fields)
    return (f"SELECT '{kind}' AS history, * FROM (UNPIVOT (SELECT extract_month, count(*) AS records, {counts} "
            f"FROM {kind}_records GROUP BY extract_month) ON COLUMNS(* EXCLUDE (extract_month, records)) INTO NAME field VALUE filled)")


FIELD_FILL_REPORT_SQL = (
    "WITH counts AS (" + _fill("sold", S.SOLD_FIELDS) + " UNION ALL " + _fill("listing", S.LISTING_FIELDS) + ") "
    "SELECT history, extract_month, field, records, filled, filled / records * 100 AS filled_percent, "
    "filled / records * 100 - lag(filled / records * 100) OVER (PARTITION BY history, field ORDER BY extract_month) AS change_points "
    "FROM counts")

_NEEDED = ["ClosePrice", "LivingArea", "DaysOnMarket", "BedroomsTotal", "BathroomsTotalInteger", "Latitude", "Longitude"]
_DATES = ["ListingContractDate", "PurchaseContractDate", "CloseDate"]
_COLUMNS = ", ".join(["extract_month", "MlsStatus", "PropertyType", "CountyOrParish", *_DATES, *_NEEDED])
_FRESH_SALES = (
    "SELECT extract_month, rec->>'MlsStatus' AS MlsStatus, rec->>'PropertyType' AS PropertyType, rec->>'CountyOrParish' AS CountyOrParish, "
    + ", ".join([_DATE.format(c=f"(rec->>'{c}')") + f" AS {c}" for c in _DATES]
                + [f"CASE WHEN json_type(rec, '$.{c}') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(rec->>'{c}' AS DOUBLE) ELSE "
                   + _NUM.format(c=f"(rec->>'{c}')") + f" END AS {c}" for c in _NEEDED])
    + f" FROM ({_RECORDS}) r WHERE query_kind = 'sold' AND extract_month = '2026-02'")


def _county_prices(side: str, history: str) -> str:
    return (f"{side} AS (SELECT CountyOrParish, strftime(CloseDate, '%Y-%m') AS YrMo, count(*) AS sales, "
            f"avg(ClosePrice / nullif(LivingArea, 0)) AS price FROM (SELECT *, {_FLAGS} FROM ({history}) h "
            "WHERE PropertyType = 'Residential') f WHERE NOT (" + " OR ".join(_FLAG_NAMES) + ") "
            "AND CountyOrParish IS NOT NULL AND CloseDate IS NOT NULL GROUP BY 1, 2)")


MONTHLY_MARKET_UPDATE_SQL = (
    f"WITH old AS (SELECT {_COLUMNS} FROM ({TYPED_SOLD_HISTORY_SQL}) h), fresh AS ({_FRESH_SALES}), "
    + _county_prices("before", "SELECT * FROM old") + ", "
    + _county_prices("after", "SELECT * FROM old WHERE extract_month <> '2026-02' UNION ALL SELECT * FROM fresh "
                     "WHERE MlsStatus = 'Closed' AND strftime(CloseDate, '%Y-%m') = '2026-02'")
    + " SELECT CountyOrParish, YrMo, coalesce(b.sales, 0) AS sales_before, coalesce(a.sales, 0) AS sales_after, "
    "b.price AS Price_Per_SqFt_before, a.price AS Price_Per_SqFt_after FROM before b FULL JOIN after a USING (CountyOrParish, YrMo)")
