"""Continuous export of property records as feed pages arrive.

A Structured Streaming query reads newly stored page files and hands each
micro-batch to ``process_batch``, which

* appends the batch's kept records to the per-month exports of each query
  kind (``<out>/<kind>/records/extract_month=M/batch_id=N``),
* records every page version it saw in a ledger
  (``<out>/ledger/query_kind=K/extract_month=M/batch_id=N``) with its
  status and number of kept records, and
* lists unusable page versions under ``<out>/quarantine``.

A batch only adds its own rows, so its work does not grow with what came
before. The running counts are summed from the ledger when they are read.

Every write replaces exactly the partitions of its batch, so a batch that is
retried after a failure rewrites the same files, and the checkpoint makes a
restarted query resume after the last committed batch. A page that arrives
again (a retry, or a copy arriving late) is resolved when the exports are
read: only the latest fetch of each ``page_id`` counts, exactly as in the
batch export, and records always stay with the month their page asked for.

``merge_files`` turns the small files that many batches leave into one file per
month. Each merge writes new files (``<out>/<kind>/merged/run=R``) and only then
notes which months and batches they stand for (``<out>/<kind>/merges``), so a
merge that stops halfway changes nothing. Readers pass over the files it
replaced, which are not deleted.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from homestat import schema as S
from homestat.functions.literals import literal_table
from homestat.session import claim_folder, prepare_output
from homestat.sources import exports, feed

FEED_PAGE_SCHEMA = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("query_kind", T.StringType()),
    T.StructField("extract_month", T.StringType()),
    T.StructField("page_no", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

KINDS = [exports.SOLD, exports.LISTING]

LEDGER_COLUMNS = ["page_id", "fetched_at", "batch_id", "page_no", "http_status", "reason", "kept_records",
                  "query_kind", "extract_month"]


def _overwrite(df: DataFrame, path: str, partition_by: list[str]) -> None:
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
        .partitionBy(*partition_by).parquet(path)


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def _written_counts(spark: SparkSession, path: str, batch_id: int) -> DataFrame:
    """Records that a batch has written per page version, read from two columns of its files."""
    files = f"{path}/{S.EXTRACT_MONTH}=*/batch_id={batch_id}"
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(files)
    version = "page_id long, fetched_at timestamp"
    wrote = len(pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern) or [])
    written = spark.read.schema(version).parquet(files) if wrote else literal_table(spark, [], version)
    return written.groupBy("page_id", "fetched_at").agg(F.count(F.lit(1)).alias("kept_records"))


def process_batch(batch: DataFrame, batch_id: int, out_dir: str) -> None:
    """Export one micro-batch of stored pages; safe to run again for the same ``batch_id``.

    Page bodies are parsed once per batch; the parsed pages (without their
    bodies) are kept for the few writes the batch makes. Records are made
    once, while they are written, and counted from their files.
    """
    parsed = feed.parse_pages(feed.latest_fetches(batch)).drop("body").persist()
    try:
        kept_counts = []
        for kind in KINDS:
            recs = feed.conform(feed.page_records(parsed.where(F.col("query_kind") == F.lit(kind))),
                                exports.LAYOUTS[kind], keep=["page_id", "fetched_at", S.EXTRACT_MONTH])
            kept = recs.where(exports.month_window_predicate(kind)).withColumn("batch_id", F.lit(batch_id))
            # Rows of a month come together first, or every task would write a file for every month.
            _overwrite(kept.hint("rebalance", S.EXTRACT_MONTH), f"{out_dir}/{kind}/records", [S.EXTRACT_MONTH, "batch_id"])
            kept_counts.append(_written_counts(batch.sparkSession, f"{out_dir}/{kind}/records", batch_id))
        counts = kept_counts[0].unionByName(kept_counts[1])
        ledger = (parsed.select("page_id", "fetched_at", "page_no", "http_status", "reason", "query_kind",
                                S.EXTRACT_MONTH)
                  .join(counts, ["page_id", "fetched_at"], "left")
                  .withColumn("kept_records", F.coalesce(F.col("kept_records"), F.lit(0)).cast("long"))
                  .withColumn("batch_id", F.lit(batch_id))
                  .select(*LEDGER_COLUMNS)).persist()
    except BaseException:
        parsed.unpersist()
        raise
    try:
        _overwrite(ledger, f"{out_dir}/ledger", ["query_kind", S.EXTRACT_MONTH, "batch_id"])
        _overwrite(ledger.where(F.col("reason").isNotNull()), f"{out_dir}/quarantine", ["batch_id"])
        claim_folder(batch.sparkSession, f"{out_dir}/finished/{batch_id}")
    finally:
        ledger.unpersist()
        parsed.unpersist()


def read_ledger(spark: SparkSession, out_dir: str) -> DataFrame:
    sch = T.StructType([
        T.StructField("page_id", T.LongType()), T.StructField("fetched_at", T.TimestampType()),
        T.StructField("page_no", T.IntegerType()), T.StructField("http_status", T.IntegerType()),
        T.StructField("reason", T.StringType()), T.StructField("kept_records", T.LongType()),
        T.StructField("query_kind", T.StringType()), T.StructField(S.EXTRACT_MONTH, T.StringType()),
        T.StructField("batch_id", T.LongType()),
    ])
    return spark.read.schema(sch).parquet(f"{out_dir}/ledger")


def latest_versions(ledger: DataFrame) -> DataFrame:
    """The counting version of each page: its latest fetch, first seen in the earliest batch."""
    w = Window.partitionBy("page_id").orderBy(F.col("fetched_at").desc(), F.col("batch_id").asc())
    return ledger.withColumn("__rank", F.row_number().over(w)).where(F.col("__rank") == 1).drop("__rank")


def count_pages(ledger: DataFrame) -> DataFrame:
    """Per query kind and month: distinct pages, and records of the latest version of each page."""
    pages = ledger.groupBy("query_kind", S.EXTRACT_MONTH).agg(F.countDistinct("page_id").alias("pages"))
    records = latest_versions(ledger).groupBy("query_kind", S.EXTRACT_MONTH) \
        .agg(F.sum("kept_records").alias("records"))
    return pages.join(records, ["query_kind", S.EXTRACT_MONTH], "left") \
        .select("query_kind", S.EXTRACT_MONTH, F.col("pages").cast("long"),
                F.coalesce(F.col("records"), F.lit(0)).cast("long").alias("records"))


def start(spark: SparkSession, source_dir: str, out_dir: str, file_glob: str = "*.parquet",
          max_files_per_trigger: int | None = None, available_now: bool = True, replace: bool = False):
    """Start the export stream over page files stored under ``source_dir``.

    With ``available_now`` the query processes every file present and stops;
    otherwise it keeps running. A batch takes all new files unless
    ``max_files_per_trigger`` limits it. Progress is kept in ``<out_dir>/_checkpoint``.
    An existing ``out_dir`` must be one the library made (an earlier run of
    this stream) unless ``replace`` is given.
    """
    prepare_output(spark, out_dir, replace)
    claim_folder(spark, out_dir)
    reader = spark.readStream.schema(FEED_PAGE_SCHEMA).option("pathGlobFilter", file_glob)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(source_dir).select(*[f.name for f in FEED_PAGE_SCHEMA.fields])
    writer = (stream.writeStream
              .foreachBatch(lambda df, bid: process_batch(df, bid, out_dir))
              .option("checkpointLocation", f"{out_dir}/_checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _record_schema(kind: str) -> T.StructType:
    page = [T.StructField("page_id", T.LongType()), T.StructField("fetched_at", T.TimestampType())]
    return T.StructType(page + S.export_schema(exports.LAYOUTS[kind]).fields).add(S.EXTRACT_MONTH, "string").add("batch_id", "long")


def _of_month(values: dict[str, str | int], default: str | int) -> Column:
    """The value that belongs to a row's export month."""
    if not values:
        return F.lit(default)
    pairs = F.create_map(*[F.lit(x) for pair in values.items() for x in pair])
    return F.coalesce(F.try_element_at(pairs, F.col(S.EXTRACT_MONTH)), F.lit(default))


def _stored_records(spark: SparkSession, out_dir: str, kind: str) -> DataFrame:
    """Records of all page versions, each with its ``file``: from merged files, and from batches no merge has covered."""
    schema, path = _record_schema(kind), f"{out_dir}/{kind}"
    if not _exists(spark, f"{path}/records"):
        return literal_table(spark, [], schema.add("file", "string"))
    merges = _merged_months(spark, out_dir, kind)
    columns = [*schema.names, F.col("_metadata.file_path").alias("file")]
    rows = spark.read.schema(schema).parquet(f"{path}/records") \
        .where(F.col("batch_id") > _of_month({m: last for m, (last, _) in merges.items()}, -1)).select(*columns)
    if merges:
        merged = spark.read.schema(_record_schema(kind).add("run", "string")).parquet(f"{path}/merged")
        rows = rows.unionByName(merged.where(F.col("run") == _of_month({m: run for m, (_, run) in merges.items()}, "")).select(*columns))
    return rows


def _of_latest_versions(records: DataFrame, ledger: DataFrame) -> DataFrame:
    version = ["page_id", "fetched_at", "batch_id"]
    return records.join(latest_versions(ledger).select(*version), version, "left_semi")


def export_view(spark: SparkSession, out_dir: str, kind: str) -> DataFrame:
    """The exports of ``kind`` as they stand: records of the latest version of every page."""
    return _of_latest_versions(_stored_records(spark, out_dir, kind), read_ledger(spark, out_dir)).drop("file")


def _merged_months(spark: SparkSession, out_dir: str, kind: str) -> dict[str, tuple[int, str]]:
    """The last merge of each month: the last batch it covers, and its run. One small row per month."""
    path = f"{out_dir}/{kind}/merges"
    if not _exists(spark, path):
        return {}
    merges = spark.read.schema(f"{S.EXTRACT_MONTH} string, last_batch long, run string").parquet(path)
    latest = merges.groupBy(S.EXTRACT_MONTH).agg(F.max(F.struct("last_batch", "run")).alias("merge"))
    return {r[0]: (r.merge.last_batch, r.merge.run) for r in latest.collect()}


def _last_finished_batch(spark: SparkSession, out_dir: str) -> int:
    """The newest batch whose writes are all done, or -1. A batch still being written must not be merged."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{out_dir}/finished")
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [f.getPath().getName() for f in fs.listStatus(path)] if fs.exists(path) else []
    return max((int(n) for n in names if n.isdigit()), default=-1)


def merge_files(spark: SparkSession, out_dir: str, kind: str) -> DataFrame:
    """Merge each month's exported records of ``kind`` into one file; return records and files per month.

    Only months with batches since their last merge are written again, so
    running it twice changes nothing. The stream may run on meanwhile: its
    later batches stay beside the merged files until the next merge.
    """
    stored, last = _stored_records(spark, out_dir, kind), _last_finished_batch(spark, out_dir)
    merged_to = _of_month({m: batch for m, (batch, _) in _merged_months(spark, out_dir, kind).items()}, -1)
    ledger = read_ledger(spark, out_dir).where(F.col("batch_id") <= F.lit(last))
    new = ledger.where((F.col("query_kind") == F.lit(kind)) & (F.col("batch_id") > merged_to))
    months = sorted(r[0] for r in new.select(S.EXTRACT_MONTH).distinct().collect())
    if months:
        run = f"run-{uuid.uuid4().hex}"
        rows = stored.where(F.col(S.EXTRACT_MONTH).isin(months) & (F.col("batch_id") <= F.lit(last))).drop("file")
        # One task writes a month's file row by row; months are spread over the tasks.
        _of_latest_versions(rows, ledger).repartition(S.EXTRACT_MONTH) \
            .write.partitionBy(S.EXTRACT_MONTH).parquet(f"{out_dir}/{kind}/merged/run={run}")
        literal_table(spark, [(m, last, run) for m in months], f"{S.EXTRACT_MONTH} string, last_batch long, run string") \
            .coalesce(1).write.mode("append").parquet(f"{out_dir}/{kind}/merges")
    before = stored.groupBy(S.EXTRACT_MONTH).agg(F.count_distinct("file").alias("files_before"))
    after = _of_latest_versions(_stored_records(spark, out_dir, kind), read_ledger(spark, out_dir)) \
        .groupBy(S.EXTRACT_MONTH).agg(F.count(F.lit(1)).alias("records"), F.count_distinct("file").alias("files_after"))
    return after.join(before, S.EXTRACT_MONTH).select(
        F.lit(kind).alias("query_kind"), S.EXTRACT_MONTH, "records", "files_before", "files_after")


def quarantine_view(spark: SparkSession, out_dir: str) -> DataFrame:
    """Pages whose latest fetch is unusable, with the reason."""
    return latest_versions(read_ledger(spark, out_dir)).where(F.col("reason").isNotNull()) \
        .select("page_id", "query_kind", S.EXTRACT_MONTH, "http_status", "reason")


def counts_view(spark: SparkSession, out_dir: str) -> DataFrame:
    """The running counts of pages and exported records per query kind and month."""
    return count_pages(read_ledger(spark, out_dir))
