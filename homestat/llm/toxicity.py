"""Score texts for toxicity by their nearest labelled examples.

Texts become TF-IDF vectors over every word and word beginning that several
labelled examples hold. A term also counts by how much its share of toxic
examples differs from the average, so one insult outweighs many plain words
and no insult is lost because it stood beside another one. The labelled
vectors are kept in a block-max inverted index: upper bounds per block of
examples rule out most of them, and the neighbours found are exact.

Neighbours vote with their cosine as weight. The vote is weighed against the
share of toxic texts among all examples, so weak evidence stays near that share.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Collection, Iterable, Iterator
from itertools import chain, repeat
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from homestat.llm.tables import in_slices, read_table, stored

MAX_EXAMPLES = 20_000  # labelled texts to learn from; of more, the ones with the smallest hash are taken
NEIGHBOURS = 15
PRIOR_WEIGHT = 1.0
MIN_SUPPORT = 3  # examples that must hold a term
MIN_PRECISION = 0.7  # of the examples with a term, the share that is toxic if it is named as evidence
TOXIC_SCORE = 0.7
STEMS = (4, 5, 6)
_WORD = re.compile(r"[^\W\d_]+")
MAX_COUNT = 255  # more occurrences of a term in one text count as this many
_BY_COUNT = np.concatenate(([0], 1 + np.log(np.arange(1, MAX_COUNT + 1)))).astype(np.float32)
SLICE = 128  # texts scored at a time
KEPT_WORDS = 60_000  # words whose terms a task remembers from one slice to the next
HASH_SEED = 42  # Spark's, so that both sides hash alike

# How the index treats a term, by the number of examples that hold it. Results do not depend on it.
COMMON = 0.15  # from this share on: a full row of weights
RARE = 200  # up to this number: always read
MANY = 20  # one example in so many is compared one by one; of more, whole lists are added up
BLOCKS = 256  # groups of examples for which the largest weight of every other term is kept


def word_terms(word: str) -> list[str]:
    """A word and its beginnings, which are marked by a star."""
    return [word, *[word[:k] + "*" for k in STEMS if len(word) >= k]]


def count_words(text: str | None) -> Counter:
    return Counter(_WORD.findall((text or "").lower()))


class Vocabulary:
    """Turns texts into the numbers of their known terms.

    Terms are known by their hash, which takes a fraction of the memory of their text.
    """

    def __init__(self, hashes: np.ndarray):
        """``hashes`` of the terms, ascending; a term's place is its number."""
        self.hashes = hashes
        # The first words seen are not looked up again: their rows in a table of their terms' numbers.
        self.row: dict[str, int] = {}
        self.table = np.zeros((0, 1 + len(STEMS)), np.int32)
        # The same for the longest beginnings of words, which new words often share with earlier ones.
        self.head: dict[str, int] = {}
        self.beginnings = np.zeros((0, len(STEMS)), np.int32)

    def _numbers(self, terms: Collection[str]) -> np.ndarray:
        """The number of each term, -1 for an unknown one."""
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, terms, repeat(HASH_SEED)), np.uint64, len(terms)).view(np.int64)
        if not len(self.hashes):
            return np.full(len(terms), -1, np.int32)
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(self.hashes[at] == hashes, at, -1).astype(np.int32)

    def _look_up(self, words: list[str]) -> np.ndarray:
        """The numbers of each word's terms, one row per word. Words that begin alike share the work on their beginnings."""
        longest = [w[:STEMS[-1]] for w in words]
        heads = list(set(longest).difference(self.head))
        table = np.full((len(heads), len(STEMS)), -1, np.int32)
        for i, k in enumerate(STEMS):
            stems = {h[:k] for h in heads if len(h) >= k}
            known = dict(zip(stems, self._numbers([s + "*" for s in stems]).tolist()))
            table[:, i] = [known.get(h[:k], -1) for h in heads]
        self.head.update(zip(heads, range(len(self.head), len(self.head) + len(heads))))
        table = np.concatenate((self.beginnings, table))
        found = table[np.fromiter(map(self.head.__getitem__, longest), np.int64, len(longest))]
        if len(self.head) <= KEPT_WORDS:
            self.beginnings = table
        else:
            for _ in heads:
                self.head.popitem()
        return np.column_stack((self._numbers(words), found))

    def read(self, texts: Iterable[str | None]) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each text the numbers of its known terms, ascending, and how often each occurs."""
        counted = [count_words(t) for t in texts]
        new = list(set().union(*counted).difference(self.row))
        self.row.update(zip(new, range(len(self.row), len(self.row) + len(new))))
        numbers = np.concatenate((self.table, self._look_up(new)))
        sizes = [len(own) for own in counted]
        rows = np.fromiter(map(self.row.__getitem__, chain.from_iterable(counted)), np.int64, sum(sizes))
        counts = np.minimum(np.fromiter(chain.from_iterable(own.values() for own in counted), np.int64, len(rows)), MAX_COUNT)
        if len(self.row) <= KEPT_WORDS:
            self.table = numbers
        else:
            for _ in new:
                self.row.popitem()
        # Text, term and count in one number each: sorting brings together words that begin alike and so share terms.
        text, terms = np.repeat(np.arange(len(counted)), sizes), numbers[rows]
        found = np.sort(((text[:, None] << 40) + (terms.astype(np.int64) << 8) + counts[:, None])[terms >= 0])
        first = np.flatnonzero(np.diff(found >> 8, prepend=-1))
        counts = np.add.reduceat(found & 255, first) if len(first) else found
        terms, counts = (found[first] >> 8).astype(np.uint32).view(np.int32), np.minimum(counts, MAX_COUNT).astype(np.uint8)
        ends = np.searchsorted(found[first], np.arange(len(counted) + 1) << 40).tolist()
        return [(terms[i:j], counts[i:j]) for i, j in zip(ends, ends[1:])]


def _ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All places in the ranges that begin at ``starts``, one range after the other."""
    at = np.repeat(starts - np.cumsum(lengths) + lengths, lengths)
    at += np.arange(len(at))
    return at


def _slices(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The values in the same ranges as one array; quicker than by place if the ranges are few and long."""
    return np.concatenate([values[:0], *[values[a:b] for a, b in zip(starts.tolist(), ends.tolist())]])


class TermIndex:
    """Block-max index of labelled texts, for the exact nearest ones by cosine.

    Examples are ordered by length, so that the weights inside a block are much
    alike. Rows of common terms and lists of rare ones are always added up. For
    the terms in between, a block's largest weights give an upper bound, and the
    real weights are read only for examples whose bound reaches the k-th best
    cosine found so far. If those are many, the lists that tell most for their
    length are added up first.
    """

    def __init__(self, texts: list[bytes], weights: np.ndarray, held: np.ndarray):
        """``texts`` are packed terms and counts; ``held`` has each term's number of examples."""
        self.size, self.weights = len(texts), weights.astype(np.float32)
        self.place = np.argsort([len(t) for t in texts], kind="stable")
        common, middle = np.flatnonzero(held > COMMON * self.size), np.flatnonzero((held > RARE) & (held <= COMMON * self.size))
        self.row, self.number = np.full(len(held), -1, np.int32), np.full(len(held), -1, np.int32)
        self.row[common], self.number[middle] = np.arange(len(common)), np.arange(len(middle))
        self.rows = np.zeros((len(common), self.size), np.float32)
        self.largest = np.zeros((len(middle), BLOCKS), np.float32)
        self.edges = np.arange(BLOCKS + 1) * self.size // BLOCKS
        self.sizes = np.diff(self.edges)
        self.scale = np.zeros(self.size, np.float32)  # makes an example's vector one of length 1
        # Terms without a row: the examples that hold them by term, and the middle terms by example.
        self.lengths = np.where(self.row < 0, held, 0)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.holders, self.counts = np.zeros(self.lengths.sum(), np.min_scalar_type(self.size)), np.zeros(self.lengths.sum(), np.uint8)
        self.own_terms, self.own_counts = np.zeros(held[middle].sum(), np.min_scalar_type(len(middle))), np.zeros(held[middle].sum(), np.uint8)
        self.own = np.zeros(self.size + 1, np.int64)
        free = self.starts.copy()
        for block, (start, end) in enumerate(zip(self.edges[:-1].tolist(), self.edges[1:].tolist())):
            # A block's weights are gathered close together first: in the large tables each would be far from the next.
            rows, largest = np.zeros((end - start, len(common)), np.float32), np.zeros(len(middle), np.float32)
            for i in range(start, end):
                terms, counts = unpack(texts[self.place[i]])
                values, row, number = _BY_COUNT.take(counts), self.row.take(terms), self.number.take(terms)
                weighted = values * self.weights.take(terms)
                self.scale[i] = 1 / (np.linalg.norm(weighted) or 1)
                full, rest, mine = np.flatnonzero(row >= 0), np.flatnonzero(row < 0), np.flatnonzero(number >= 0)
                rows[i - start, row.take(full)] = weighted.take(full) * self.scale[i]
                listed = terms.take(rest)
                at = free.take(listed)
                self.holders[at], self.counts[at], free[listed] = i, counts.take(rest), at + 1
                number, upto = number.take(mine), self.own[i] + len(mine)
                self.own_terms[self.own[i]:upto], self.own_counts[self.own[i]:upto], self.own[i + 1] = number, counts.take(mine), upto
                largest[number] = np.maximum(largest.take(number), values.take(mine) * self.scale[i])
            self.rows[:, start:end], self.largest[:, block] = rows.T, largest
        self.use = self.largest.mean(axis=1) / np.maximum(held[middle], 1)  # how much a list tells for its length

    def _add_lists(self, terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """What ``terms`` add to the cosine of every example, read from the lists of their holders."""
        n = self.lengths[terms]
        at = _ranges(self.starts[terms], n)
        products = _BY_COUNT.take(self.counts.take(at))
        products *= np.repeat(weights, n)
        return np.bincount(self.holders.take(at), products, self.size).astype(np.float32) * self.scale

    def _add_own(self, examples: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """What the middle terms, with ``weights`` by number, add to the cosines of some ``examples``."""
        starts, ends = self.own[examples], self.own[examples + 1]
        n = ends - starts
        products = weights.take(_slices(self.own_terms, starts, ends)) * _BY_COUNT.take(_slices(self.own_counts, starts, ends))
        products = np.append(products, np.float32(0))
        return np.where(n > 0, np.add.reduceat(products, np.cumsum(n) - n), 0) * self.scale[examples]

    def nearest(self, texts: list[tuple[np.ndarray, np.ndarray]], k: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each text, places and cosines of the k nearest examples; of equally near ones, the first."""
        vectors, common = [], np.zeros((len(texts), len(self.rows)), np.float32)
        for i, (terms, counts) in enumerate(texts):
            v = _BY_COUNT[counts] * self.weights[terms]
            v /= np.linalg.norm(v) or 1
            full = self.row[terms] >= 0
            common[i, self.row[terms[full]]] = v[full]
            vectors.append((terms[~full], v[~full] * self.weights[terms[~full]]))
        for cosines, (terms, weights) in zip(common @ self.rows, vectors):
            middle = self.number[terms] >= 0
            cosines = cosines + self._add_lists(terms[~middle], weights[~middle])
            terms, weights = terms[middle], weights[middle]
            order = np.argsort(-weights * self.use[self.number[terms]])
            left, cosines = self._finish(cosines, terms[order], weights[order], k)
            least = np.partition(cosines, -k)[-k] if k < len(cosines) else 0
            near = cosines >= max(least - 1e-5, 1e-6)
            places, cosines = self.place[left[near]], cosines[near]
            best = np.lexsort((places, -np.round(cosines, 5)))[:k]
            yield places[best], cosines[best]

    def _finish(self, cosines: np.ndarray, terms: np.ndarray, weights: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Examples that can be among the k nearest and their cosines, from ``cosines`` without the middle ``terms``, most useful first."""
        numbers, some = self.number[terms], np.arange(self.size)
        by_number = np.zeros(len(self.largest), np.float32)
        by_number[numbers] = weights
        while True:
            bound = cosines + np.repeat(weights @ self.largest.take(numbers, axis=0) + np.float32(1e-5), self.sizes)
            # The most promising examples show what the k-th best cosine is at least.
            if 2 * k < self.size:
                some = np.argpartition(bound, -2 * k)[-2 * k:]
            first = cosines[some] + self._add_own(some, by_number)
            least = np.partition(first, -k)[-k] if k < len(first) else 0
            left = np.flatnonzero(bound >= max(least - 1e-5, 1e-6))
            if len(left) * MANY <= self.size or not len(terms):
                rest = np.setdiff1d(left, some, assume_unique=True)
                return self._compare(some, first, rest[np.argsort(-bound[rest])], bound, cosines, by_number, k)
            share = np.cumsum(weights * self.use[numbers] * self.lengths[terms])
            upto = int(np.searchsorted(share, share[-1] / 2)) + 1
            cosines = cosines + self._add_lists(terms[:upto], weights[:upto])
            by_number[numbers[:upto]] = 0
            terms, weights, numbers = terms[upto:], weights[upto:], numbers[upto:]

    def _compare(self, first: np.ndarray, found: np.ndarray, left: np.ndarray, bound: np.ndarray, cosines: np.ndarray, by_number: np.ndarray,
                 k: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``first`` examples, whose cosines are ``found``, and those of ``left``, ordered by ``bound``, up to where no other can be among the k nearest."""
        upto, step = 0, 2 * k
        while upto < len(left) and (len(found) < k or bound[left[upto]] >= np.partition(found, -k)[-k] - 1e-5):
            some = left[upto:upto + step]
            found = np.append(found, cosines[some] + self._add_own(some, by_number))
            upto, step = upto + len(some), 2 * step
        return np.append(first, left[:upto]), found


def pack(terms: np.ndarray, counts: np.ndarray) -> bytes:
    """A text's ascending term numbers and counts in few bytes."""
    return zlib.compress(np.diff(terms, prepend=0).astype(np.int32).tobytes() + counts.tobytes(), 1)


def unpack(packed: bytes) -> tuple[np.ndarray, np.ndarray]:
    data = zlib.decompress(packed)
    n = len(data) // 5
    return np.cumsum(np.frombuffer(data, np.int32, n)), np.frombuffer(data, np.uint8, n, 4 * n)


class PackedIndex(NamedTuple):
    """Travels as packed texts and arrives as a TermIndex, which is many times larger."""

    texts: list[bytes]
    weights: np.ndarray
    held: np.ndarray

    def __reduce__(self) -> tuple:
        return TermIndex, tuple(self)


class Examples(NamedTuple):
    """Labelled TF-IDF vectors and what is needed to make more of them."""

    terms: np.ndarray  # their hashes, ascending
    telling: dict[int, str]  # terms that are evidence of toxicity by themselves
    index: TermIndex | PackedIndex
    toxic: np.ndarray
    ids: np.ndarray
    rate: float  # share of toxic examples

    def score(self, texts: list[tuple[np.ndarray, np.ndarray]]) -> Iterator[tuple[float, list[str], list[int]]]:
        """For each text the likelihood of the toxic label, its telling terms and the ids of its toxic neighbours."""
        for (terms, _), (places, cosines) in zip(texts, self.index.nearest(texts, NEIGHBOURS)):
            votes = cosines @ self.toxic[places] + PRIOR_WEIGHT * self.rate
            telling = sorted(self.telling[t] for t in self.telling.keys() & terms.tolist())
            yield float(votes / (cosines.sum() + PRIOR_WEIGHT)), telling, self.ids[places][self.toxic[places] == 1].tolist()


def learn_examples(docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES) -> Examples:
    """Weigh the terms and build the index from ``docs`` (doc_id, text) with ``labels`` (doc_id, toxic 0/1), one example per distinct text.

    A text that is labelled both ways counts as toxic.
    """
    chosen = labels.where("toxic IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples)
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")  # at most max_examples small rows
    sample = stored(sample.groupBy("text").agg(F.min("doc_id").alias("doc_id"), F.max("toxic").alias("toxic")), "labelled-examples")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            # Whole words under 0, beginnings under their length: only the different ones get their star.
            found = {(toxic, k): Counter() for toxic in (0, 1) for k in (0, *STEMS)}
            for text, toxic in zip(batch["text"], batch["toxic"]):
                words = count_words(text).keys()
                found[int(toxic), 0].update(words)
                for k in STEMS:
                    found[int(toxic), k].update({w[:k] for w in words if len(w) >= k})
            by = {toxic: {t + "*" * (k > 0): n for k in (0, *STEMS) for t, n in found[toxic, k].items()} for toxic in (0, 1)}
            yield pd.DataFrame([(t, n, by[0].get(t, 0)) for t, n in by[1].items()], columns=["term", "toxic", "clean"])
            yield pd.DataFrame([(t, 0, n) for t, n in by[0].items() if t not in by[1]], columns=["term", "toxic", "clean"])

    counts = sample.mapInPandas(count, "term string, toxic long, clean long").groupBy("term").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    # Terms that are evidence by themselves keep their text.
    telling = (F.col("toxic") >= MIN_SUPPORT) & (F.col("toxic") >= MIN_PRECISION * (F.col("toxic") + F.col("clean")))
    held = counts.where(F.col("toxic") + F.col("clean") >= MIN_SUPPORT).select(
        F.xxhash64("term").alias("hash"), "toxic", "clean", F.when(telling, F.col("term")).alias("telling")).orderBy("hash").toArrow()
    terms, toxic, clean = (held[c].to_numpy().astype(np.int64) for c in ("hash", "toxic", "clean"))
    names = {i: t for i, t in enumerate(held["telling"].to_pylist()) if t is not None}
    known = docs.sparkSession.sparkContext.broadcast(terms)

    def number(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        vocabulary = Vocabulary(known.value)
        for batch in in_slices(batches):
            yield batch[["doc_id", "toxic"]].assign(packed=[pack(*t) for t in vocabulary.read(batch["text"])])

    numbered = stored(sample.mapInPandas(number, "doc_id long, toxic int, packed binary"), "example-terms")
    size, n_toxic = numbered.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    rate = (n_toxic + 0.5) / (size + 1)
    odds = np.log((toxic + rate) / (clean + 1 - rate)) - np.log(rate / (1 - rate))
    weights = (np.log((1 + size) / (1 + toxic + clean)) + 1) * np.abs(odds)
    rows = numbered.orderBy("doc_id", "packed").collect()
    return Examples(terms, names, PackedIndex([bytes(r["packed"]) for r in rows], weights, toxic + clean),
                    np.array([r["toxic"] for r in rows], np.int64),
                    np.array([-1 if r["doc_id"] is None else r["doc_id"] for r in rows], np.int64), rate)


def score_toxicity(docs: DataFrame, examples: Examples) -> DataFrame:
    """Every row of ``docs`` (doc_id, text, any other columns) with its score and evidence.

    Returns doc_id, score (0 to 1), predicted (1 from TOXIC_SCORE on), and
    the telling terms and toxic neighbours behind the score. Texts without any
    known term, such as NULL and empty ones, get the rate of all examples.
    """
    index = docs.sparkSession.sparkContext.broadcast(examples)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = Vocabulary(index.value.terms)
        # Only a few texts at a time leave their Arrow batch, which can hold very many.
        for rows in chain.from_iterable((b.slice(at, SLICE) for at in range(0, b.num_rows, SLICE)) for b in batches):
            scores, terms, neighbours = zip(*index.value.score(vocabulary.read(rows["text"].to_pylist())))
            yield pa.RecordBatch.from_arrays([rows["doc_id"].cast(pa.int64()), pa.array(scores, pa.float64()), pa.array(terms, pa.list_(pa.string())),
                                              pa.array(neighbours, pa.list_(pa.int64()))], ["doc_id", "score", "terms", "neighbours"])

    scored = docs.select("doc_id", "text").mapInArrow(score, "doc_id long, score double, terms array<string>, neighbours array<long>")
    return scored.select("doc_id", "score", (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"), "terms", "neighbours")


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept out of learning, to measure how well the scores hold."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def learn_from_tables(docs: DataFrame, labels: DataFrame) -> Examples:
    """Examples from the labelled documents that are not held out."""
    return learn_examples(docs, labels.where(~held_out(F.col("doc_id"))))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Every document's toxicity score, learnt from labelled documents that are not held out."""
    docs = read_table(spark, root, "documents")
    scored = score_toxicity(docs, learn_from_tables(docs, read_table(spark, root, "labels")))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted", "terms", "neighbours")
