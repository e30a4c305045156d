"""Reference SQL of the feed-page queries, in the DuckDB dialect.

Written independently of the Spark code over ``feed_pages`` registered as a
view; the tests run both and compare.
"""

from homestat import schema as S
from homestat.plans.market_sql import _DATE

LATEST_FETCHES_SQL = (
    "SELECT * FROM feed_pages QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY fetched_at DESC) = 1")

_REASON = ("CASE WHEN http_status <> 200 THEN 'http_status' WHEN NOT json_valid(body) THEN 'invalid_json' "
           "WHEN coalesce(json_type(body, '$.value') <> 'ARRAY', true) THEN 'no_value' END")

QUARANTINE_FEED_PAGES_SQL = (
    "SELECT page_id, query_kind, extract_month, http_status, reason FROM (SELECT *, " + _REASON
    + " AS reason FROM (" + LATEST_FETCHES_SQL + ") l) p WHERE reason IS NOT NULL")

_RECORDS = (
    "SELECT page_id, query_kind, extract_month, CAST(generate_subscripts(vals, 1) - 1 AS INTEGER) AS record_index, "
    "unnest(vals) AS rec FROM (SELECT *, json_extract(body, '$.value[*]') AS vals FROM (" + LATEST_FETCHES_SQL
    + ") l WHERE " + _REASON.replace("CASE WHEN", "(CASE WHEN", 1) + ") IS NULL) u")

PARSE_FEED_PAGES_SQL = (
    "SELECT page_id, record_index, query_kind, extract_month, rec->>'ListingKey' AS ListingKey, "
    "rec->>'MlsStatus' AS MlsStatus, rec->>'PropertyType' AS PropertyType, rec->>'CloseDate' AS CloseDate "
    "FROM (" + _RECORDS + ") r")


def _conform(kind: str, fields: list[str]) -> str:
    names = ", ".join(f"'{f}'" for f in dict.fromkeys(fields))
    return ("SELECT page_id, record_index, rec->>'ListingKey' AS ListingKey, rec->>'MlsStatus' AS MlsStatus, "
            f"CAST(len(list_intersect(list_distinct(json_keys(rec)), [{names}])) AS INTEGER) AS present_fields "
            f"FROM ({_RECORDS}) r WHERE query_kind = '{kind}'")


CONFORM_SOLD_FIELDS_SQL = _conform("sold", S.SOLD_FIELDS)
CONFORM_LISTING_FIELDS_SQL = _conform("listing", S.LISTING_FIELDS)

_WHOLE = ("CASE WHEN json_type(rec, '$.ListingKeyNumeric') IN ('BIGINT', 'UBIGINT') "
          "THEN CAST(rec->>'ListingKeyNumeric' AS BIGINT) "
          "WHEN json_type(rec, '$.ListingKeyNumeric') = 'DOUBLE' "
          "AND CAST(rec->>'ListingKeyNumeric' AS DOUBLE) = floor(CAST(rec->>'ListingKeyNumeric' AS DOUBLE)) "
          "THEN CAST(CAST(rec->>'ListingKeyNumeric' AS DOUBLE) AS BIGINT) "
          "WHEN json_type(rec, '$.ListingKeyNumeric') = 'VARCHAR' "
          "AND regexp_full_match(trim(rec->>'ListingKeyNumeric'), '[+-]?[0-9]+') "
          "THEN CAST(trim(rec->>'ListingKeyNumeric') AS BIGINT) END")


def _export(kind: str, month: str | None) -> str:
    dates = ", ".join(f"{_DATE.format(c=chr(40) + 'rec->>' + repr(c) + chr(41))} AS {c}" for c in S.DATE_FIELDS)
    typed = ("SELECT rec->>'ListingKey' AS ListingKey, " + _WHOLE + " AS ListingKeyNumeric, extract_month, "
             "rec->>'MlsStatus' AS MlsStatus, rec->>'PropertyType' AS PropertyType, "
             "rec->>'CountyOrParish' AS CountyOrParish, " + dates + f" FROM ({_RECORDS}) r "
             f"WHERE query_kind = '{kind}'" + (f" AND extract_month = '{month}'" if month else ""))
    start = "CAST(strptime(extract_month || '-01', '%Y-%m-%d') AS DATE)"
    date = "CloseDate" if kind == "sold" else "ListingContractDate"
    cond = f"{date} >= {start} AND {date} < CAST({start} + INTERVAL 1 MONTH AS DATE)"
    if kind == "sold":
        cond = "MlsStatus = 'Closed' AND " + cond
    return f"SELECT * FROM ({typed}) t WHERE {cond}"


EXTRACT_SOLD_MONTH_SQL = _export("sold", "2026-02")
EXTRACT_LISTINGS_MONTH_SQL = _export("listing", "2026-04")
BACKFILL_SOLD_EXPORTS_SQL = _export("sold", None)
BACKFILL_LISTING_EXPORTS_SQL = _export("listing", None)
REFRESH_SOLD_HISTORY_SQL = (
    "SELECT ListingKey, extract_month, 'history' AS source FROM sold_records WHERE extract_month <> '2026-02' "
    "UNION ALL SELECT ListingKey, extract_month, 'feed' AS source FROM (" + EXTRACT_SOLD_MONTH_SQL + ") f")

EXPORT_COMPLETENESS_SQL = (
    "WITH bad AS (" + QUARANTINE_FEED_PAGES_SQL + "), p AS (SELECT *, page_id NOT IN (SELECT page_id FROM bad) AS usable "
    "FROM feed_pages QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY fetched_at DESC) = 1), "
    "t AS (SELECT *, max(page_no) OVER (PARTITION BY query_kind, extract_month) AS top FROM p), "
    "m AS (SELECT query_kind, extract_month, count(*) AS pages, count(*) FILTER (WHERE NOT usable) AS unusable_pages, "
    "max(page_no) + 1 - count(DISTINCT page_no) AS missing_pages, "
    "bool_or(CASE WHEN usable AND page_no = top THEN NOT list_contains(json_keys(body), '@odata.nextLink') ELSE false END) "
    "AS last_page_found FROM t GROUP BY 1, 2) "
    "SELECT *, unusable_pages = 0 AND missing_pages = 0 AND last_page_found AS complete FROM m")
