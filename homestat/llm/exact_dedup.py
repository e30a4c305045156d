"""Exact deduplication by naming text blocks with integers.

Each text is cut into blocks of fixed length. The distinct blocks are sorted
and numbered, so equal blocks share an integer name. Neighbouring names of a
document are then paired and the distinct pairs are numbered in the same way,
again and again, until every document has a single name. Two documents end
with the same name only if their texts are identical: a hash only deals the
blocks out to tasks, and blocks that share a hash are told apart by content.

Only the first step moves text between machines, and each task sends a block
once however many copies it has read.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from homestat.llm.tables import read_table, stored

BLOCK_CHARS = 4096


def _blocks(text: Column, size: int) -> Column:
    return F.when(F.length(text) <= size, F.array(text)).otherwise(
        F.regexp_extract_all(text, F.lit(f"(?s).{{1,{size}}}"), F.lit(0)))


def _numbered(df: DataFrame, order: list[str]) -> DataFrame:
    """Sorted rows with an integer ``name`` each."""
    return df.sortWithinPartitions(*order).withColumn("name", F.monotonically_increasing_id())


def _first_names(docs: DataFrame, size: int, hash_block: Callable[[Column], Column]) -> DataFrame:
    """One row per block: row, doc_id, text_sha256, pos, n (blocks of the row) and the block's name."""
    blocks = docs.select(F.explode(_blocks(F.col("text"), size)).alias("block"))
    sets = blocks.groupBy(hash_block(F.col("block")).alias("key")).agg(F.collect_set("block").alias("blocks"))
    told_apart = sets.select("key", (F.size("blocks") > 1).alias("shared"), F.explode("blocks").alias("block"))
    names = stored(_numbered(
        told_apart.select("key", F.when(F.col("shared"), F.col("block")).alias("content")), ["key", "content"]), "block-names")

    parts = (docs.select(F.monotonically_increasing_id().alias("row"), "doc_id",
                         F.sha2("text", 256).alias("text_sha256"), _blocks(F.col("text"), size).alias("blocks"))
             .select("row", "doc_id", "text_sha256", F.size("blocks").alias("n"), F.posexplode("blocks").alias("pos", "block"))
             .withColumn("key", hash_block(F.col("block"))))
    if names.where("content IS NOT NULL").isEmpty():
        named = parts.drop("block").join(names.drop("content"), "key")
    else:
        named = parts.join(names, (parts["key"] == names["key"])
                           & (F.col("content").isNull() | (F.col("content") == F.col("block"))))
    return named.select("row", "doc_id", "text_sha256", "n", "pos", "name")


def name_documents(docs: DataFrame, size: int = BLOCK_CHARS,
                   hash_block: Callable[[Column], Column] = F.xxhash64) -> DataFrame:
    """Every row of ``docs`` (doc_id, text) with its identity (``level``, ``name``).

    Rows have the same identity exactly when their texts are equal; a NULL
    text counts as empty. Also returns text_sha256 and a row number ``row``.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    current = stored(_first_names(docs, size, hash_block), "document-names")
    longest = current.agg(F.max("n")).first()[0] or 1
    keep = ["row", "doc_id", "text_sha256", "name"]
    finished, level = current.where("n = 1").select(*keep, F.lit(0).alias("level")), 0
    while longest > 1:
        level += 1
        halves = current.where("n > 1").groupBy("row", "n", F.floor(F.col("pos") / 2).cast("int").alias("pos")).agg(
            F.first("doc_id").alias("doc_id"), F.first("text_sha256").alias("text_sha256"),
            F.max(F.when(F.col("pos") % 2 == 0, F.col("name"))).alias("left"),
            F.coalesce(F.max(F.when(F.col("pos") % 2 == 1, F.col("name"))), F.lit(-1)).alias("right"))
        pairs = stored(_numbered(halves.select("left", "right").distinct(), ["left", "right"]), "pair-names")
        current = stored(halves.join(pairs, ["left", "right"]).select(
            "row", "doc_id", "text_sha256", F.ceil(F.col("n") / 2).cast("int").alias("n"), "pos", "name"), "document-names")
        finished = finished.unionByName(current.where("n = 1").select(*keep, F.lit(level).alias("level")))
        longest = (longest + 1) // 2
    return finished


def find_exact_copies(docs: DataFrame, size: int = BLOCK_CHARS) -> DataFrame:
    """Which rows of ``docs`` (doc_id, text, any other columns) repeat another row's text.

    One row per input row: doc_id, keep_id (the largest doc_id with this
    text, which stays), group_size, kept and text_sha256. Of rows that repeat
    both text and doc_id one is kept. A NULL doc_id sorts before all others.
    An empty table gives an empty result.
    """
    named = name_documents(docs, size)
    groups = named.groupBy("level", "name").agg(F.max(F.struct("doc_id", "row")).alias("last"), F.count("*").alias("group_size"))
    return named.join(groups, ["level", "name"]).select(
        "doc_id", F.col("last.doc_id").alias("keep_id"), "group_size",
        (F.col("row") == F.col("last.row")).alias("kept"), "text_sha256")


def exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the copy of its text that stays."""
    return find_exact_copies(read_table(spark, root, "documents"))
