"""Similarity join of documents on their word n-gram sets.

Documents with the same n-gram set form one class, so copies never multiply.
Each class gets a MinHash signature, cut into bands; classes that share a band
are compared on their full n-gram sets. The number of bands follows from the
similarity and the recall asked for.

Classes that meet in several bands are compared in the first of them only.
A band shared by very many classes is dealt out in blocks, and what leaves a
task is one row per class: how many links it has there and which component
of the links it belongs to. So the output grows with the documents, not with
the pairs, and no pair is left out.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homestat.llm.components import connected_components
from homestat.llm.tables import in_slices, read_table, stored
from homestat.llm.word_hashes import ngram_set

NGRAM_WORDS = 5
MIN_SIMILARITY = 0.8
TARGET_RECALL = 0.999
ROWS_PER_BAND = 5
BLOCK_NGRAMS = 1_000_000  # n-grams compared at once; more are split over tasks
FILTER_BITS = 1 << 25  # size of the filter that picks documents to read again; a full filter lets more through, never fewer


def bands_for_recall(similarity: float, rows: int, recall: float) -> int:
    """Bands needed so that a pair of this similarity shares at least one with probability ``recall``."""
    return math.ceil(math.log(1 - recall) / math.log(1 - similarity ** rows))


def band_hashes(grams: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """MinHash signature of an n-gram set, one 64-bit hash per band."""
    random = np.random.default_rng(11)
    factors = random.integers(0, 2**63, bands * rows, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    lowest = np.full(bands * rows, np.uint64(2**64 - 1))
    for at in range(0, len(grams), 1024):  # keeps the products in the processor's cache
        np.minimum(lowest, (grams[at:at + 1024, None] * factors).min(axis=0), out=lowest)
    lowest = (lowest >> np.uint64(16)).reshape(bands, rows)
    total = np.zeros(bands, np.uint64)
    for r in range(rows):
        total = total * np.uint64(0x9E3779B97F4A7C15) + lowest[:, r]
    return total.view(np.int64)


def set_id(grams: np.ndarray) -> bytes:
    return hashlib.blake2b(grams.tobytes(), digest_size=16).digest()


def id_filter(ids: DataFrame, bits: int = FILTER_BITS) -> np.ndarray:
    """A bit array of fixed size with the bit of every row's ``bit`` number set."""
    words = ids.groupBy(F.floor(F.col("bit") / 64).alias("word")).agg(
        F.expr("bit_or(shiftleft(1L, CAST(bit % 64 AS int)))").alias("value")).toPandas()
    out = np.zeros(bits // 64, np.int64)
    out[words["word"].to_numpy(np.int64)] = words["value"].to_numpy(np.int64)
    return out


def compare_block(block: pd.DataFrame, similarity: float) -> pd.DataFrame:
    """Links among the classes of one block of a band: per class their number (counting copies) and the component's smallest id."""
    ids, copies, band = block["set_id"].tolist(), block["copies"].to_numpy(), int(block["band"].iloc[0])
    earlier = np.stack(block["bands"].to_numpy())[:, :band]
    crossing = block["low"].iloc[0] != block["high"].iloc[0]
    side = (block["part"] == block["low"]).to_numpy()
    sets = [np.frombuffer(g, np.uint64) for g in block["grams"]]
    sizes = np.array([len(s) for s in sets])
    _, grams = np.unique(np.concatenate(sets), return_inverse=True)
    starts = np.cumsum(sizes) - sizes
    links, root = np.zeros(len(ids), np.int64), list(range(len(ids)))

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    inside = np.zeros(grams.max() + 1, bool)
    for i in range(len(ids) - 1):
        mine, rest = grams[starts[i]:starts[i] + sizes[i]], slice(i + 1, None)
        inside[mine] = True
        common = np.add.reduceat(inside[grams[starts[i + 1]:]].astype(np.int64), starts[rest] - starts[i + 1])
        inside[mine] = False
        linked = common >= similarity * (sizes[i] + sizes[rest] - common) - 1e-9
        linked &= ~(earlier[rest] == earlier[i]).any(axis=1)
        if crossing:
            linked &= side[rest] != side[i]
        for j in np.flatnonzero(linked) + i + 1:
            root[find(j)] = find(i)
        links[i] += copies[rest][linked].sum()
        links[rest] += copies[i] * linked
    lowest: dict[int, bytes] = {}
    for i, x in enumerate(ids):
        lowest[find(i)] = min(x, lowest.get(find(i), x))
    out = pd.DataFrame({"set_id": ids, "root": [lowest[find(i)] for i in range(len(ids))], "links": links})
    return out[out["links"] > 0]


def link_documents(docs: DataFrame, n: int = NGRAM_WORDS, similarity: float = MIN_SIMILARITY,
                   recall: float = TARGET_RECALL, rows: int = ROWS_PER_BAND, block_ngrams: int = BLOCK_NGRAMS) -> DataFrame:
    """Near-duplicate class of every row of ``docs`` (doc_id, text, any other columns).

    Returns doc_id, class_id (the smallest doc_id among all documents that
    are joined through links), n_links (other documents whose n-gram set has
    at least the given Jaccard similarity), n_copies (of these, the ones with
    the same n-gram set) and n_ngrams. A text of fewer than n words is one
    n-gram. NULL and empty texts have none: they are copies of each other and
    link to nothing else. A NULL doc_id counts as the largest.
    """
    bands = bands_for_recall(similarity, rows, recall)

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in in_slices(batches):
            sets = [ngram_set(t, n) for t in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "set_id": [set_id(s) for s in sets], "n_ngrams": [len(s) for s in sets],
                                "bands": [band_hashes(s, bands, rows) if len(s) else [] for s in sets]})

    def gather(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in in_slices(batches):
            bit = batch["bit"].to_numpy(np.int64)
            sets = [ngram_set(t, n) for t in batch["text"][wanted.value[bit // 64] >> (bit % 64) & 1 == 1]]
            yield pd.DataFrame({"set_id": [set_id(s) for s in sets], "grams": [s.tobytes() for s in sets]})

    signed = stored(docs.select("doc_id", "text").mapInPandas(
        sign, "doc_id long, set_id binary, n_ngrams int, bands array<long>"), "signatures")
    classes = signed.groupBy("set_id").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies"),
                                           F.first("n_ngrams").alias("n_ngrams"), F.first("bands").alias("bands"))
    classes = stored(classes, "classes")

    met = classes.select("set_id", "n_ngrams", F.posexplode("bands").alias("band", "value"))
    shared = stored(met.groupBy("band", "value").agg(F.count("*").alias("members"), F.sum("n_ngrams").alias("total"))
                    .where("members > 1"), "shared-bands")
    members = stored(met.drop("n_ngrams").join(shared, ["band", "value"]).join(classes, "set_id"), "band-members")
    # A band whose members also share an earlier band has nothing new to compare.
    same = F.lit(False)
    for b in range(bands - 1):
        same = same | ((F.lit(b) < F.col("band")) & (F.min(F.col("bands")[b]) == F.max(F.col("bands")[b])))
    new = members.groupBy("band", "value").agg(same.alias("seen")).where("NOT seen").drop("seen")
    members = stored(members.join(new, ["band", "value"]), "band-members")

    # Only the few documents that meet others are needed in full. A filter picks them while reading, so no text is shuffled.
    bit = F.pmod(F.xxhash64("doc_id"), F.lit(FILTER_BITS)).alias("bit")
    wanted = docs.sparkSession.sparkContext.broadcast(id_filter(members.select(F.col("first_id").alias("doc_id")).select(bit).distinct()))
    grams = docs.select("text", bit).mapInPandas(gather, "set_id binary, grams binary")
    grams = grams.join(members.select("set_id").distinct(), "set_id", "left_semi").dropDuplicates(["set_id"])
    parts = F.ceil(F.col("total") / block_ngrams).cast("int")
    dealt = (members.withColumn("parts", parts).withColumn("part", F.pmod(F.xxhash64("set_id"), F.col("parts")).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
             .withColumn("low", F.least("part", "other")).withColumn("high", F.greatest("part", "other"))
             .select("band", "value", "low", "high", "part", "set_id", "copies", "bands").join(grams, "set_id"))
    found = stored(dealt.groupBy("band", "value", "low", "high").applyInPandas(
        lambda block: compare_block(block, similarity), "set_id binary, root binary, links long"), "class-links")

    roots = connected_components(found.select(F.col("set_id").alias("a"), F.col("root").alias("b")))
    linked = found.groupBy("set_id").agg(F.sum("links").alias("links"))
    grouped = (classes.select("set_id", "first_id", "copies").join(linked, "set_id", "left")
               .join(roots.withColumnRenamed("node", "set_id"), "set_id", "left")
               .withColumn("root", F.coalesce("root", "set_id")))
    firsts = grouped.groupBy("root").agg(F.min("first_id").alias("class_id"))
    grouped = grouped.join(firsts, "root").select("set_id", "class_id", "copies", F.coalesce("links", F.lit(0)).alias("links"))
    return signed.join(grouped, "set_id").select(
        "doc_id", "class_id", (F.col("links") + F.col("copies") - 1).alias("n_links"), (F.col("copies") - 1).alias("n_copies"), "n_ngrams")


def near_duplicate_classes(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its near-duplicate class and number of links."""
    return link_documents(read_table(spark, root, "documents"))
