"""Find benchmark passages in training documents, even with words changed.

Spaced seeds are fixed masks over a short window of words. Each mask ignores
some positions, so a window still matches when a changed word falls on one.
The seeds of the documents are joined with those of the benchmark; at every hit
the document and the benchmark item are laid side by side and compared word by
word, and the best stretch decides.

Most seeds of a document are in no benchmark item. A Bloom filter of bounded
size drops them while the documents are read, so that only the few others are
shuffled, and a fuller filter lets more of them through, never fewer.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homestat.llm.near_duplicates import id_filter
from homestat.llm.tables import in_slices, read_table, stored
from homestat.llm.word_hashes import mix, window_hashes, word_hashes

# 1: the word must match; 0: any word. Together they find a stretch of 12 words with any single word changed, and many with two.
SEED_MASKS = ["110110110111", "111011011011", "101101111101", "111111"]
SHORT = 6  # items of fewer words are looked up as a whole
MIN_WORDS = 12  # an overlap shorter than this counts only if it is the whole item
MIN_IDENTITY = 0.8
MAX_FILTER_BITS = 1 << 26
_PROBES = (0, 17, 34)  # bits of a seed to skip for each of the filter's looks


def seeds(words: np.ndarray, lengths: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and places of the seeds of a text, by all masks and by whole stretches of the given ``lengths``."""
    spans = [[i for i, c in enumerate(mask) if c == "1"] for mask in SEED_MASKS] + [list(range(n)) for n in lengths]
    found = [window_hashes(words, span) ^ mix(np.array([sum(1 << i for i in span)], np.uint64)) for span in spans]
    return np.concatenate(found).view(np.int64), np.concatenate([np.arange(len(f), dtype=np.int32) for f in found])


def _best_stretch(same: np.ndarray) -> tuple[int, int]:
    """The stretch with the most agreeing words, each differing word outweighing three of them."""
    total = np.concatenate(([0], np.cumsum(np.where(same, 1, -3))))
    gain = total - np.minimum.accumulate(total)
    end = int(gain.argmax())
    return int(total[:end + 1].argmin()) if end else 0, end


def find_overlaps(docs: DataFrame, benchmark: DataFrame, max_filter_bits: int = MAX_FILTER_BITS) -> DataFrame:
    """Documents of ``docs`` (doc_id, text) that contain passages of ``benchmark`` (item_id, text).

    One row per document row and item: doc_id, item_id, start_word and
    end_word of the overlap in the document, matched_words and item_words. An
    overlap has at least MIN_WORDS words (or the whole item) of which at
    least MIN_IDENTITY agree. NULL and empty texts overlap with nothing.
    Repeated rows of either table are answered one by one.
    """
    def read_items(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in in_slices(batches):
            words = [word_hashes(t) for t in batch["text"]]
            found = [seeds(w, []) if len(w) >= SHORT else seeds(w, [len(w)] if len(w) else []) for w in words]
            yield pd.DataFrame({"item": batch["item"], "item_id": batch["item_id"], "item_words": [len(w) for w in words], "theirs": [w.tobytes() for w in words],
                                "seeds": [s for s, _ in found], "at": [a for _, a in found]})

    items = stored(benchmark.select(F.monotonically_increasing_id().alias("item"), "item_id", "text").mapInPandas(
        read_items, "item long, item_id long, item_words int, theirs binary, seeds array<long>, at array<int>"), "benchmark-items")
    wanted = items.select("item", "item_words", F.inline(F.arrays_zip(F.col("seeds").alias("seed"), "at")))
    count = items.agg(F.coalesce(F.sum(F.size("seeds")), F.lit(0))).first()[0]
    lengths = [r[0] for r in items.where(F.col("item_words").between(1, SHORT - 1)).select("item_words").distinct().collect()]  # at most SHORT - 1
    bits = max(1 << 16, min(max_filter_bits, 1 << (64 * count).bit_length()))
    looks = F.explode(F.array(*[F.shiftrightunsigned("seed", s).bitwiseAND(F.lit(bits - 1)) for s in _PROBES]))
    present = docs.sparkSession.sparkContext.broadcast(id_filter(wanted.select(looks.alias("bit")).distinct(), bits))

    def maybe(found: np.ndarray) -> np.ndarray:
        """Places of the seeds that the benchmark may have."""
        at = np.arange(len(found))
        for skip in _PROBES:
            bit = (found[at].view(np.uint64) >> np.uint64(skip)).view(np.int64) & (bits - 1)
            at = at[present.value[bit >> 6] >> (bit & 63) & 1 == 1]
        return at

    def read_docs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in in_slices(batches):
            rows = []
            for row, doc_id, text in batch.itertuples(index=False):
                words = word_hashes(text)
                found, places = seeds(words, lengths)
                left = maybe(found)
                if len(left):
                    rows.append((row, doc_id, len(words), words.tobytes(), found[left], places[left]))
            yield pd.DataFrame(rows, columns=["row", "doc_id", "n", "mine", "seeds", "places"])

    read = stored(docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text").mapInPandas(
        read_docs, "row long, doc_id long, n int, mine binary, seeds array<long>, places array<int>"), "documents-with-seeds")
    hits = (read.select("row", F.inline(F.arrays_zip(F.col("seeds").alias("seed"), F.col("places").alias("place")))).join(wanted, "seed")
            .select("row", "item", (F.col("place") - F.col("at")).alias("shift")).distinct())
    # The words of both texts that lie side by side, 8 bytes each.
    start, end = F.greatest("shift", F.lit(0)), F.least("n", F.col("shift") + F.col("item_words"))
    beside = (hits.join(read.drop("seeds", "places"), "row").join(items.drop("seeds", "at"), "item").select(
        "row", "doc_id", "item", "item_id", "item_words", start.alias("start"),
        F.substring("mine", start * 8 + 1, (end - start) * 8).alias("mine"),
        F.substring("theirs", (start - F.col("shift")) * 8 + 1, (end - start) * 8).alias("theirs")))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in in_slices(batches):
            same = [np.frombuffer(a, np.uint64) == np.frombuffer(b, np.uint64) for a, b in zip(batch["mine"], batch["theirs"])]
            spans = [_best_stretch(s) for s in same]
            batch = batch.drop(columns=["mine", "theirs"]).assign(matched_words=[int(s[a:b].sum()) for s, (a, b) in zip(same, spans)],
                                                                 start_word=batch["start"] + [a for a, _ in spans], end_word=batch["start"] + [b for _, b in spans])
            length = batch["end_word"] - batch["start_word"]
            yield batch[(length >= np.minimum(MIN_WORDS, batch["item_words"])) & (batch["matched_words"] >= MIN_IDENTITY * length)].drop(columns="start")

    found = beside.mapInPandas(compare, "row long, doc_id long, item long, item_id long, item_words int, matched_words int, start_word int, end_word int")
    longest = F.max_by(F.struct("doc_id", "item_id", "start_word", "end_word", "matched_words", "item_words"), F.struct("matched_words", -F.col("start_word")))
    return found.groupBy("row", "item").agg(longest.alias("best")).select("best.*")


def benchmark_overlaps(spark: SparkSession, root: str) -> DataFrame:
    """Every document that contains a benchmark passage, with the passage and its place."""
    return find_overlaps(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
