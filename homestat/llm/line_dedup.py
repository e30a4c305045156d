"""Remove passages that an earlier document already has, line by line.

Every line that is long enough to be removed is linked to the first document
that holds it, and so is every run of lines that just is: its lines may each
have stood alone in other documents before. A later document is then aligned with each of these partners by patience diff: lines that occur
once in both are matched in order, and the gaps between them are aligned in the
same way. Aligned blocks of enough words are deleted from the later document.

Rare lines name a document's true source; a line found in very many documents
adds one link for each of them and never pairs them with each other, so common
lines need no frequency limit. The first holder of a line always keeps it.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homestat.llm.tables import may_be_in, read_table, stored
from homestat.llm.word_hashes import mix

MIN_BLOCK_WORDS = 20
_STEP = np.uint64(0x9E3779B97F4A7C15)
_BACK = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))  # undoes a multiplication by _STEP


def _in_order(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest choice of pairs, sorted by their first place, whose second places ascend too."""
    tails: list[int] = []
    ends: list[int] = []
    before = []
    for k, (_, j) in enumerate(pairs):
        at = bisect_left(tails, j)
        before.append(ends[at - 1] if at else -1)
        tails[at:at + 1], ends[at:at + 1] = [j], [k]
    chosen, k = [], ends[-1] if ends else -1
    while k >= 0:
        chosen.append(pairs[k])
        k = before[k]
    return chosen[::-1]


def _numbered(lines: Sequence) -> list[tuple]:
    """Each line with how often it has occurred so far, which makes all of them unique."""
    seen: Counter = Counter()
    out = []
    for x in lines:
        seen[x] += 1
        out.append((x, seen[x]))
    return out


def patience_diff(a: Sequence, b: Sequence) -> list[tuple[int, int]]:
    """Places of equal lines in ``a`` and ``b``, ascending in both."""
    found, ranges = [], [(0, len(a), 0, len(b))]
    while ranges:
        i, i_end, j, j_end = ranges.pop()
        while i < i_end and j < j_end and a[i] == b[j]:
            found.append((i, j))
            i, j = i + 1, j + 1
        while i < i_end and j < j_end and a[i_end - 1] == b[j_end - 1]:
            i_end, j_end = i_end - 1, j_end - 1
            found.append((i_end, j_end))
        if i == i_end or j == j_end:
            continue
        x, y = a[i:i_end], b[j:j_end]
        n, m = Counter(x), Counter(y)
        place = {line: k for k, line in enumerate(y) if m[line] == 1}
        anchors = [(i + k, j + place[line]) for k, line in enumerate(x) if n[line] == 1 and line in place]
        if not anchors:
            place = {line: k for k, line in enumerate(_numbered(y))}
            found += _in_order([(i + k, j + place[line]) for k, line in enumerate(_numbered(x)) if line in place])
            continue
        chosen = _in_order(anchors)
        found += chosen
        edges = [(i - 1, j - 1), *chosen, (i_end, j_end)]
        ranges += [(p + 1, q, r + 1, s) for (p, r), (q, s) in pairwise(edges) if p + 1 < q and r + 1 < s]
    return sorted(found)


def repeated_lines(earlier: Sequence, later: Sequence, words: Sequence[int], min_words: int) -> list[int]:
    """Lines of ``later`` inside aligned blocks of at least ``min_words`` words."""
    blocks = defaultdict(list)
    block, last = 0, (-2, -2)
    for i, j in patience_diff(earlier, later):
        block += (i, j) != (last[0] + 1, last[1] + 1)
        blocks[block].append(j)
        last = (i, j)
    return [j for lines in blocks.values() if sum(words[j] for j in lines) >= min_words for j in lines]


def line_runs(lines: np.ndarray, words: np.ndarray, min_words: int) -> np.ndarray:
    """Hashes of the shortest runs of two or more lines with ``min_words`` words, from each line on and up to each line."""
    n = len(lines)
    total = np.concatenate(([0], np.cumsum(words, dtype=np.int64)))
    places = np.flatnonzero(np.asarray(words) > 0)
    ends = np.searchsorted(total, total[places] + min_words)
    starts = np.searchsorted(total, total[places + 1] - min_words, side="right") - 1
    start, end = np.concatenate((places, starts)), np.concatenate((ends, places + 1))
    fits = (start >= 0) & (end <= n) & (end - start > 1)
    start, end = start[fits], end[fits]
    powers, inverse = (np.cumprod(np.append(np.uint64(1), np.full(n, x)), dtype=np.uint64) for x in (_STEP, _BACK))
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(np.asarray(lines).astype(np.int64).view(np.uint64) * powers[:n], dtype=np.uint64)))
    return np.unique(mix((sums[end] - sums[start]) * inverse[start])).view(np.int64)


def remove_repeated_lines(docs: DataFrame, min_words: int = MIN_BLOCK_WORDS) -> DataFrame:
    """``docs`` (doc_id, text, any other columns) without passages that a document of smaller doc_id has.

    Returns doc_id, text and lines_removed for every row. Rows that repeat
    both doc_id and text count as one document and are edited alike. A NULL
    doc_id comes first. NULL text stays NULL. Words are counted by spaces.
    """
    text = F.coalesce("text", F.lit(""))
    keyed = docs.select("doc_id", "text", F.struct("doc_id", F.xxhash64(text).alias("hash")).alias("doc"))
    lines = F.split(text, "\n")

    @F.pandas_udf("array<long>")
    def runs(lines: pd.Series, words: pd.Series) -> pd.Series:
        return pd.Series([line_runs(x, w, min_words) for x, w in zip(lines, words)], dtype=object)

    lined = keyed.select(
        "doc", F.transform(lines, lambda x: F.xxhash64(x)).alias("lines"),
        F.transform(lines, lambda x: F.when(x == "", 0).otherwise(F.length(x) - F.length(F.replace(x, F.lit(" "), F.lit(""))) + 1)).alias("words"))
    lined = stored(lined.withColumn("runs", runs("lines", "words")), "document-lines")
    # Shorter lines are only ever removed as part of a run.
    long = F.filter("lines", lambda _, i: F.element_at("words", i + 1) >= min_words)
    holders = lined.select("doc", F.explode(F.array_distinct(F.concat(long, "runs"))).alias("line"))
    firsts = holders.groupBy("line").agg(F.min("doc").alias("first"), F.max("doc").alias("last")).where("first < last").drop("last")
    pairs = holders.join(firsts, "line").where("first < doc").select("first", "doc").distinct()
    aligned = (pairs.join(lined.select(F.col("doc").alias("first"), F.col("lines").alias("earlier")).dropDuplicates(["first"]), "first")
               .join(lined.drop("runs").dropDuplicates(["doc"]), "doc").select("doc", "earlier", "lines", "words"))

    def align(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            cuts = [repeated_lines(a.tolist(), b.tolist(), w.tolist(), min_words)
                    for a, b, w in zip(batch["earlier"], batch["lines"], batch["words"])]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "hash": batch["hash"], "cut": cuts})[[bool(c) for c in cuts]]

    cuts = (aligned.select("doc.doc_id", "doc.hash", "earlier", "lines", "words")
            .mapInPandas(align, "doc_id long, hash long, cut array<int>")
            .groupBy(F.struct("doc_id", "hash").alias("doc")).agg(F.array_distinct(F.flatten(F.collect_list("cut"))).alias("cut")))

    @F.pandas_udf("string")
    def without(text: pd.Series, cut: pd.Series) -> pd.Series:
        def rest(t: str, c: list[int]) -> str:
            gone = set(c)
            return "\n".join(x for i, x in enumerate(t.split("\n")) if i not in gone)
        return pd.Series([None if t is None else rest(t, c) for t, c in zip(text, cut)], dtype=object)

    cuts = stored(cuts, "repeated-lines")
    touched = may_be_in(F.col("doc_id"), cuts.select("doc.doc_id"), "doc_id")
    edited = without(F.when(F.col("cut").isNotNull(), F.col("text")), "cut")
    changed = keyed.where(touched).join(cuts, "doc", "left").select(
        "doc_id", F.coalesce(edited, "text").alias("text"), F.coalesce(F.size("cut"), F.lit(0)).alias("lines_removed"))
    return keyed.where(~touched).select("doc_id", "text", F.lit(0).alias("lines_removed")).unionByName(changed)


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the passages that an earlier one has."""
    return remove_repeated_lines(read_table(spark, root, "documents"))
