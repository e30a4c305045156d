"""Prepare the documents table for language-model training, stage by stage.

Each stage takes a session, the documents its predecessor kept and the folder of
tables, and returns the documents it keeps; the last returns token ids. Between
stages the documents are written and read again, so a lost machine costs one
stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from homestat.llm.benchmark_overlap import find_overlaps
from homestat.llm.bpe import TOKENIZER_FILE, encode_texts
from homestat.llm.exact_dedup import find_exact_copies
from homestat.llm.near_duplicates import link_documents
from homestat.llm.tables import may_be_in, read_table, stored
from homestat.llm.toxicity import learn_from_tables, score_toxicity


def row_key() -> Column:
    """Tells rows apart by doc_id and text, since a doc_id can be missing or repeated."""
    return F.xxhash64("doc_id", "text")


def by_key(docs: DataFrame) -> DataFrame:
    """``docs`` with each row's key as its doc_id."""
    return docs.select(row_key().alias("doc_id"), "text")


def without(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """``docs`` except the rows whose key is in ``keys`` (doc_id, as named by ``by_key``)."""
    gone = stored(keys.select(F.col("doc_id").alias("gone_key")).distinct(), "dropped-documents")
    doubtful = may_be_in(row_key(), gone, "gone_key")
    return docs.where(~doubtful).unionByName(docs.where(doubtful).join(gone, row_key() == F.col("gone_key"), "left_anti"))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are not predicted to be toxic."""
    examples = learn_from_tables(docs, read_table(spark, sf_dir, "labels"))
    return without(docs, score_toxicity(by_key(docs), examples).where("predicted = 1"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text: the one with the largest doc_id."""
    copies = stored(find_exact_copies(docs), "exact-copies")
    by_text = copies.groupBy("doc_id", "text_sha256").agg(F.max("kept").alias("kept"), F.count("*").alias("n"))
    dropped, repeated = stored(by_text.where("NOT kept"), "dropped-copies"), stored(by_text.where("kept AND n > 1"), "repeated-rows")
    sha = F.sha2(F.coalesce(docs["text"], F.lit("")), 256)

    def matching(some: DataFrame, how: str, rows: DataFrame) -> DataFrame:
        some = some.select(F.col("doc_id").alias("its_id"), F.col("text_sha256").alias("its_sha"))
        return rows.join(some, rows["doc_id"].eqNullSafe(F.col("its_id")) & (sha == F.col("its_sha")), how)

    doubtful = may_be_in(docs["doc_id"], dropped.select("doc_id").unionByName(repeated.select("doc_id")), "doc_id")
    kept = matching(dropped, "left_anti", docs.where(doubtful))
    if not repeated.isEmpty():
        kept = matching(repeated, "left_anti", kept).unionByName(matching(repeated, "left_semi", kept).dropDuplicates(["doc_id", "text"]))
    return docs.where(~doubtful).unionByName(kept)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates: the one with the smallest doc_id, a NULL one last. Empty texts are one group."""
    linked = link_documents(by_key(docs)).where("n_links > 0").select(F.col("doc_id").alias("key"), "class_id").distinct()
    rows = docs.select(row_key().alias("key"), F.col("doc_id").alias("its_id")).groupBy("key").agg(F.min("its_id").alias("its_id"), F.count("*").alias("n"))
    members = stored(linked.join(rows, "key"), "near-duplicates")
    first = F.min(F.struct(F.col("its_id").isNull().alias("last"), "its_id", "key", "n"))
    kept = stored(members.groupBy("class_id").agg(first.alias("first")).select("first.key", "first.n"), "kept-documents")
    rest = without(docs, members.join(kept, "key", "left_anti").select(F.col("key").alias("doc_id")))
    repeated = kept.where("n > 1").select(F.col("key").alias("repeated_key"))
    if repeated.isEmpty():
        return rest
    once = rest.join(repeated, row_key() == F.col("repeated_key"), "left_semi").dropDuplicates(["doc_id", "text"])
    return rest.join(repeated, row_key() == F.col("repeated_key"), "left_anti").unionByName(once)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without any benchmark passage."""
    return without(docs, find_overlaps(by_key(docs), read_table(spark, sf_dir, "benchmark")))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document."""
    return encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_exact_copies),
    ("n-gram Jaccard join", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_passages),
    ("BPE encoding and decoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; returns the encoded documents."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
