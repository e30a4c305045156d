"""Monthly exports: records of one query kind and month, written under a fixed layout.

An export folder holds one partition per month (``extract_month=yyyy-MM``).
Writing uses dynamic partition overwrite, so a run replaces exactly the
months it writes and leaves the others as they are; rerunning a stopped run
therefore leaves every month exported exactly once. Pages that give no
records are listed under ``_skipped`` with the reason, and the rows written
per month under ``_rows``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from homestat import schema as S
from homestat.functions.literals import literal_table
from homestat.session import finish_output, prepare_output
from homestat.sources import feed
from homestat.sources.stage import CSV_READ_OPTIONS, CSV_WRITE_OPTIONS, mark_text, unmark_text

SOLD = "sold"
LISTING = "listing"

LAYOUTS = {SOLD: S.SOLD_FIELDS, LISTING: S.LISTING_FIELDS}


def month_window_predicate(kind: str) -> Column:
    """Whether a record belongs to its page's month: closed in it (sold) or listed in it (listing)."""
    start = F.to_date(F.concat(F.col(S.EXTRACT_MONTH), F.lit("-01")))
    end = F.add_months(start, 1)
    date = F.col("CloseDate") if kind == SOLD else F.col("ListingContractDate")
    inside = (date >= start) & (date < end)
    if kind == SOLD:
        return (F.col("MlsStatus") == F.lit("Closed")) & inside
    return inside


def month_records(pages: DataFrame, kind: str) -> tuple[DataFrame, DataFrame]:
    """Kept records of every page of ``kind`` (with the page's month), and the skipped pages."""
    parsed = feed.parse_pages(feed.latest_fetches(pages.where(F.col("query_kind") == F.lit(kind))))
    fields = LAYOUTS[kind]
    records = feed.conform(feed.page_records(parsed), fields, keep=["page_id", S.EXTRACT_MONTH])
    kept = records.where(month_window_predicate(kind))
    return kept, feed.quarantine(parsed)


@dataclass
class ExportReport:
    """What an export run wrote: rows per month, and the pages it skipped."""

    path: str
    rows_per_month: dict[str, int]
    skipped: DataFrame


def _write(df: DataFrame, path: str, fmt: str) -> None:
    if fmt == "csv":
        df = mark_text(df, [S.EXTRACT_MONTH])
    w = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(S.EXTRACT_MONTH)
    if fmt == "csv":
        w.options(**CSV_WRITE_OPTIONS).csv(path)
    else:
        w.parquet(path)


def read_export(spark: SparkSession, path: str, kind: str, fmt: str = "csv") -> DataFrame:
    """Read an export folder with its declared schema; ``extract_month`` comes from the partition."""
    sch = S.export_schema(LAYOUTS[kind])
    sch = sch.add(S.EXTRACT_MONTH, "string")
    if fmt == "csv":
        return unmark_text(spark.read.options(**CSV_READ_OPTIONS).schema(sch).csv(path), [S.EXTRACT_MONTH])
    return spark.read.schema(sch).parquet(path)


def write_exports(spark: SparkSession, kept: DataFrame, skipped: DataFrame, months: list[str], path: str,
                  kind: str, fmt: str = "csv", replace: bool = False) -> ExportReport:
    """Write the kept records of ``months`` to ``path``, replacing exactly those months.

    A month with no kept record gets an empty export, so an earlier export of
    it never survives. An export folder the library did not make is only
    written to with ``replace``.
    """
    prepare_output(spark, path, replace)
    fields = LAYOUTS[kind]
    # Rows of a month come together before writing, so files follow the data's size; a large month is still split.
    out = kept.where(F.col(S.EXTRACT_MONTH).isin(months)).select(*fields, S.EXTRACT_MONTH).hint("rebalance", S.EXTRACT_MONTH)
    written = Observation()  # counts the rows as they are written
    _write(out.observe(written, F.count(F.lit(1)).alias("all"),
                       *[F.count_if(F.col(S.EXTRACT_MONTH) == F.lit(m)).alias(m) for m in months]), path, fmt)
    counts = {m: written.get.get(m, 0) for m in months}
    empty = [m for m in months if not counts[m]]
    if empty:
        blank = literal_table(spark, [], S.export_schema(fields))
        for m in empty:
            w = blank.write.mode("overwrite")
            target = f"{path.rstrip('/')}/{S.EXTRACT_MONTH}={m}"
            (w.options(**CSV_WRITE_OPTIONS).csv(target) if fmt == "csv" else w.parquet(target))
    literal_table(spark, sorted(counts.items()), f"{S.EXTRACT_MONTH} string, rows long").coalesce(1) \
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
        .partitionBy(S.EXTRACT_MONTH).parquet(f"{path.rstrip('/')}/_rows")
    skipped_out = skipped.where(F.col(S.EXTRACT_MONTH).isin(months))
    skipped_out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
        .partitionBy(S.EXTRACT_MONTH).parquet(f"{path.rstrip('/')}/_skipped")
    listed = {r[0] for r in skipped_out.select(S.EXTRACT_MONTH).distinct().collect()}
    none = literal_table(spark, [], skipped_out.drop(S.EXTRACT_MONTH).schema)
    for m in set(months) - listed:  # a repaired month must not keep its earlier list
        none.write.mode("overwrite").parquet(f"{path.rstrip('/')}/_skipped/{S.EXTRACT_MONTH}={m}")
    finish_output(spark, path)
    return ExportReport(path, counts, skipped_out)


def export_month(spark: SparkSession, pages: DataFrame, kind: str, month: str, path: str,
                 fmt: str = "csv", replace: bool = False) -> ExportReport:
    """Export one month of ``kind`` from stored pages, replacing any earlier export of it."""
    kept, skipped = month_records(pages.where(F.col(S.EXTRACT_MONTH) == F.lit(month)), kind)
    return write_exports(spark, kept, skipped, [month], path, kind, fmt, replace)


def backfill(spark: SparkSession, pages: DataFrame, kind: str, path: str, fmt: str = "csv",
             replace: bool = False) -> ExportReport:
    """Export every month found among the stored pages of ``kind`` in one job."""
    kind_pages = pages.where(F.col("query_kind") == F.lit(kind))
    # One row per month asked for: a small, bounded list.
    months = sorted(r[0] for r in kind_pages.select(S.EXTRACT_MONTH).distinct().collect())
    kept, skipped = month_records(kind_pages, kind)
    return write_exports(spark, kept, skipped, months, path, kind, fmt, replace)
