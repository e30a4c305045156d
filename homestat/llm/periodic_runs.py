"""Find stretches of words that repeat periodically, and collapse them to one period.

Texts are read from left to right. Every completed block of a power-of-two
number of words becomes a catcher: it waits until its own words come round
again. Each appended word ends one new suffix per block size, and that suffix
is compared with the one catcher that is waiting at its distance. Equal hashes
mean a square, a stretch followed by itself. Squares with the same period that
touch belong to one run, so only the first of them is extended to the full run,
and words inside a known run do not report its period's multiples again.

Each word meets one comparison per block size, whatever the text repeats, and
the comparisons of one block size are made for many texts at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homestat.llm.tables import in_slices
from homestat.llm.word_hashes import mix

MIN_REPEATS = 4  # times that a period must fit into its run
MIN_LENGTH = 6  # words
BATCH_BYTES = 4_000_000  # texts read at once; a longer one is read alone

_SPACE = np.isin(np.arange(256), [32, *range(9, 14)])  # space, tab, line breaks and the like
_BYTE_CODE = np.random.default_rng(13).integers(1, 2**63, 256, dtype=np.uint64)
_STEP = np.uint64(0x9E3779B97F4A7C15)
RUNS = "array<struct<start: long, length: long, period: long>>"


def split_words(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First byte, length and hash of every word of a text's bytes."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~_SPACE[data]
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, lengths = edges[::2], edges[1::2] - edges[::2]
    if not len(starts):
        return starts, lengths, np.empty(0, np.uint64)
    at = np.flatnonzero(inside[1:-1])
    powers = np.cumprod(np.full(lengths.max(), _STEP))
    codes = _BYTE_CODE[data[at]] * powers[at - np.repeat(starts, lengths)]
    return starts, lengths, mix(np.add.reduceat(codes, np.cumsum(lengths) - lengths))


def _same_ahead(words: np.ndarray, i: int, j: int) -> int:
    """How many words from ``i`` on equal those from ``j`` on, for i < j."""
    done, width = 0, 64
    while j + done < len(words):
        a = words[i + done:i + done + width]
        b = words[j + done:j + done + width]
        differ = np.flatnonzero(a[:len(b)] != b)
        if len(differ):
            return done + int(differ[0])
        done, width = done + len(b), width * 4
    return done


def find_runs(words: np.ndarray, counts: np.ndarray) -> dict[tuple[int, int], int]:
    """Runs in a row of word hashes: first word and end, with the smallest period.

    The row holds texts of ``counts`` words, longest first, each followed by a word found nowhere else.
    """
    runs: dict[tuple[int, int], int] = {}
    period = np.zeros(len(words), np.int64)  # of a known run around each word
    end = np.zeros(len(words), np.int64)  # of that run
    size, suffixes = 1, words
    while long_enough := int((counts >= MIN_REPEATS * size).sum()):
        suffixes = suffixes[:(counts[:long_enough] + 1).sum()]
        suffixes = mix(suffixes[:-size] * _STEP + suffixes[size:])  # now of twice the block size
        caught = np.zeros(-(-len(suffixes) // size) * size, np.uint64)
        caught[:len(suffixes)] = suffixes
        caught = caught.reshape(-1, size)
        catcher, wait = np.nonzero(caught[1:] == caught[:-1, :1])
        first, distance = catcher * size, wait + size
        fits = first + distance < len(suffixes)
        before = first - size  # the same square one block earlier has reported this run already
        fits &= (before < 0) | (suffixes[before] != suffixes[np.minimum(before + distance, len(suffixes) - 1)])
        for i, q in zip(first[fits].tolist(), distance[fits].tolist()):
            if period[i] and q % period[i] == 0 and i + q + 2 * size <= end[i]:
                continue
            back = words[max(i - size, 0):i] != words[max(i - size, 0) + q:i + q]
            start = i - (int(back[::-1].argmax()) if back.any() else len(back))
            stop = i + q + _same_ahead(words, i, i + q)
            if stop - start >= max(MIN_LENGTH, MIN_REPEATS * q):
                runs[start, stop] = min(q, runs.get((start, stop), q))
                period[start:stop], end[start:stop] = runs[start, stop], stop
        size *= 2
    return runs


def collapse_batch(texts: list[str]) -> Iterator[tuple[list[tuple[int, int, int]], str]]:
    """For each text its runs (first word, length, period) and the text without their repetitions."""
    pieces = [np.frombuffer(t.encode("utf-8", "replace"), np.uint8) for t in texts]
    read = [split_words(p) for p in pieces]
    counts = np.array([len(starts) for starts, _, _ in read], np.int64)
    # One row of words for all texts, with a word of its own after each, so that no run leaves its text.
    order = np.argsort(-counts, kind="stable")
    breaks = mix(np.arange(1, len(texts) + 1, dtype=np.uint64) * _STEP)
    words = np.concatenate([x for k in order for x in (read[k][2], breaks[k:k + 1])])
    offsets = np.cumsum(counts[order] + 1) - counts[order] - 1
    found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    for (start, stop), q in find_runs(words, counts[order]).items():
        k = int(np.searchsorted(offsets, start, "right")) - 1
        found[order[k]].append((start - int(offsets[k]), stop - start, q))
    for piece, (starts, lengths, _), runs in zip(pieces, read, found):
        runs.sort(key=lambda r: (r[0], r[2]))
        changes = np.zeros(len(starts) + 1, np.int64)
        for start, length, q in runs:
            changes[start + q] += 1
            changes[start + length] -= 1
        kept = changes.cumsum()[:-1] == 0
        starts, lengths = starts[kept], lengths[kept]
        # The kept words, each with the byte after it, which becomes the space between them.
        at = np.repeat(starts - np.cumsum(lengths + 1) + lengths + 1, lengths + 1) + np.arange((lengths + 1).sum())
        out = np.append(piece, np.uint8(32))[at]
        out[np.cumsum(lengths + 1) - 1] = 32
        yield runs, out[:-1].tobytes().decode("utf-8", "replace")


def _batches(texts: list[str]) -> Iterator[list[str]]:
    batch, size = [], 0
    for t in texts:
        if batch and size + len(t) > BATCH_BYTES:
            yield batch
            batch, size = [], 0
        batch.append(t)
        size += len(t)
    if batch:
        yield batch


def collapse_runs(docs: DataFrame) -> DataFrame:
    """Periodic runs of every row of ``docs`` (doc_id, text, any other columns), and its text without repetitions.

    A run is a longest possible stretch in which every word equals the one
    ``period`` words before it, for its smallest such period; it has at least
    MIN_LENGTH words and MIN_REPEATS periods. Words are parted by spaces, tabs
    and line breaks. Returns doc_id, runs (first word counted from 0, length
    and period, by start and then period) and collapsed: the words joined by
    single spaces, without those after the first period of a run. NULL and
    empty texts have no runs and an empty collapsed text. Repeated rows are
    each answered; an empty table gives no rows.
    """
    def collapse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in in_slices(batches):
            found = [x for texts in _batches([t or "" for t in batch["text"]]) for x in collapse_batch(texts)]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "runs": [[dict(zip(("start", "length", "period"), r)) for r in runs] for runs, _ in found],
                                "collapsed": [text for _, text in found]})

    return docs.select("doc_id", "text").mapInPandas(collapse, f"doc_id long, runs {RUNS}, collapsed string")


def run_summaries(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` the number of runs, the run with most repetitions, and digests of all runs and of the collapsed text.

    Of runs that repeat equally often the first counts, then the one of the
    smallest period. Its repetitions are given in thousandths, rounded down.
    """
    # Ratios are compared by cross-multiplication, so that equal ones are equal.
    most = F.reduce("runs", F.element_at("runs", 1), lambda best, r: F.when(
        r["length"] * best["period"] > best["length"] * r["period"], r).otherwise(best))
    listed = F.concat_ws("", F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))))
    found = collapse_runs(docs).select("doc_id", F.size("runs").cast("long").alias("n_runs"), F.when(F.size("runs") > 0, most).alias("most"),
                                       F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
    return found.select("doc_id", "n_runs", "most.start", "most.length", "most.period",
                        F.expr("most.length * 1000 DIV most.period").alias("exponent_milli"), "runs_sha256", "collapsed_sha256")
