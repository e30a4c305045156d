"""Named queries over stored feed pages (``feed_pages`` under a folder of tables)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homestat import schema as S
from homestat.session import new_job_dir
from homestat.sources import exports, feed, history_store
from homestat.sources.tables import read_table


def _parsed(spark: SparkSession, root: str, kind: str | None = None) -> DataFrame:
    pages = read_table(spark, root, "feed_pages")
    if kind is not None:
        pages = pages.where(F.col("query_kind") == F.lit(kind))
    return feed.parse_pages(feed.latest_fetches(pages))


def parse_feed_pages(spark: SparkSession, root: str) -> DataFrame:
    """One row per record of every usable page, with the page it came from; text as given."""
    recs = feed.page_records(_parsed(spark, root))
    return recs.select("page_id", "record_index", "query_kind", "extract_month",
                       *[feed.field_text(f).alias(f) for f in ["ListingKey", "MlsStatus", "PropertyType",
                                                               "CloseDate"]])


def quarantine_feed_pages(spark: SparkSession, root: str) -> DataFrame:
    """Pages whose latest fetch cannot be read, with the reason."""
    return feed.quarantine(_parsed(spark, root))


def _conformed(spark: SparkSession, root: str, kind: str, fields: list[str]) -> DataFrame:
    recs = feed.page_records(_parsed(spark, root, kind))
    return recs.selectExpr("page_id", "record_index", f"{feed.present_fields_sql(fields)} AS present_fields",
                           *[f"{feed.typed_field_sql(f)} AS `{f}`" for f in fields])


def conform_sold_fields(spark: SparkSession, root: str) -> DataFrame:
    """Closed-sale records projected onto the 79-field sold layout (shown by key and field count)."""
    return _conformed(spark, root, "sold", S.SOLD_FIELDS) \
        .select("page_id", "record_index", "ListingKey", "MlsStatus", "present_fields")


def conform_listing_fields(spark: SparkSession, root: str) -> DataFrame:
    """New-listing records projected onto the 70-field listing layout (shown by key and field count)."""
    return _conformed(spark, root, "listing", S.LISTING_FIELDS) \
        .select("page_id", "record_index", "ListingKey", "MlsStatus", "present_fields")


# --- exports ---------------------------------------------------------------------------


EXPORT_VIEW = ["ListingKey", "ListingKeyNumeric", "extract_month", "MlsStatus", "PropertyType", "CountyOrParish",
               "ListingContractDate", "PurchaseContractDate", "CloseDate", "ContractStatusChangeDate"]


def _export_month(spark: SparkSession, root: str, kind: str, month: str) -> DataFrame:
    path = new_job_dir(spark, f"{kind}-exports")
    exports.export_month(spark, read_table(spark, root, "feed_pages"), kind, month, path)
    return exports.read_export(spark, path, kind).select(*EXPORT_VIEW)


def extract_sold_month(spark: SparkSession, root: str, month: str = "2026-02") -> DataFrame:
    """Write one month's sold export from the stored pages and return it as written."""
    return _export_month(spark, root, exports.SOLD, month)


def extract_listings_month(spark: SparkSession, root: str, month: str = "2026-04") -> DataFrame:
    """Write one month's listing export from the stored pages and return it as written."""
    return _export_month(spark, root, exports.LISTING, month)


def _backfill(spark: SparkSession, root: str, kind: str) -> DataFrame:
    path = new_job_dir(spark, f"{kind}-backfill")
    exports.backfill(spark, read_table(spark, root, "feed_pages"), kind, path)
    return exports.read_export(spark, path, kind).select(*EXPORT_VIEW)


def backfill_sold_exports(spark: SparkSession, root: str) -> DataFrame:
    """Write every month's sold export found among the stored pages and return them as written."""
    return _backfill(spark, root, exports.SOLD)


def backfill_listing_exports(spark: SparkSession, root: str) -> DataFrame:
    """Write every month's listing export found among the stored pages and return them as written."""
    return _backfill(spark, root, exports.LISTING)


def refresh_sold_history(spark: SparkSession, root: str, month: str = "2026-02") -> DataFrame:
    """Replace one month of a stored copy of the sold history with that month's fresh export."""
    base = new_job_dir(spark, "sold-history")
    store = f"{base}/history"
    history_store.store_history(read_table(spark, root, "sold_records"), store)
    export_path = f"{base}/export"
    exports.export_month(spark, read_table(spark, root, "feed_pages"), exports.SOLD, month, export_path)
    fresh = exports.read_export(spark, export_path, exports.SOLD).where(F.col("extract_month") == F.lit(month))
    refreshed = history_store.refresh_month(spark, store, fresh.drop("extract_month"), month)
    return refreshed.select("ListingKey", "extract_month", "source")
