"""Whiten embeddings: turn correlated dimensions into uncorrelated ones of equal spread.

Covariances come from sums of squares alone. The variance of the sum of two
dimensions exceeds the sum of their variances by twice their covariance, so the
squares of every dimension and of every sum of two dimensions give the whole
matrix. Entries are scaled to whole numbers first and centred before they are
squared, and all sums are exact at any number of rows. The matrix is small
(dimensions squared); its eigenvectors are found where the job is started.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from homestat.llm.tables import read_table

SCALE = 1024  # steps a unit of an entry is divided into
OFFSET = 100_000
COMPONENTS = 8
LARGEST = 2.0**50  # of an entry; its whole number still fits into 64 bits
WHOLE = pa.decimal128(38, 0)


def usable(column: str) -> Column:
    """Whether a vector has entries, all of them finite numbers."""
    return F.coalesce(F.forall(column, lambda x: F.coalesce(F.abs(x.cast("double")) < LARGEST, F.lit(False))), F.lit(False)) & (F.size(column) > 0)


def whole_entries(vectors: pa.Array, dims: int) -> np.ndarray:
    """Vectors of ``dims`` entries as rows of whole numbers."""
    entries = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(SCALE * entries).astype(np.int64).reshape(-1, dims) + OFFSET


def exact(values: np.ndarray, factor: int) -> np.ndarray:
    """``values`` in a form in which sums of up to ``factor`` times the largest of them cannot overflow."""
    largest = int(np.abs(values).max(initial=0))
    return values if largest * factor < 2**62 else values.astype(object)


def add_up(parts: DataFrame, keys: list[str]) -> list:
    """Totals per key over what the tasks have added up; as many rows as there are keys, whatever the data's size."""
    return parts.groupBy(*keys).agg(F.sum("n").alias("n"), F.sum("total").alias("total")).collect()


def sum_entries(vectors: DataFrame) -> tuple[int, np.ndarray]:
    """Number of vectors and sum of each dimension; vectors of another than the most frequent length do not count."""
    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, tuple] = {}
        for batch in batches:
            lengths = pc.list_value_length(batch.column(0))
            for dims in pc.unique(lengths).to_pylist():
                x = whole_entries(batch.column(0).filter(pc.equal(lengths, dims)), dims)
                n, total = sums.get(dims, (0, 0))
                sums[dims] = n + len(x), total + exact(x, len(x)).sum(axis=0).astype(object)
        for dims, (n, total) in sums.items():
            yield pa.RecordBatch.from_arrays([pa.array([dims] * dims, pa.int32()), pa.array(range(dims), pa.int32()),
                                              pa.array([n] * dims, pa.int64()), pa.array(total.tolist(), WHOLE)], ["dims", "pos", "n", "total"])

    found = add_up(vectors.mapInArrow(tally, "dims int, pos int, n long, total decimal(38,0)"), ["dims", "pos"])
    if not found:
        return 0, np.zeros(0, object)
    n, dims = max((r["n"], r["dims"]) for r in found)
    return n, np.array([int(r["total"]) for r in sorted(found, key=lambda r: r["pos"]) if r["dims"] == dims], object)


def sum_squares(vectors: DataFrame, centre: np.ndarray) -> np.ndarray:
    """Sums of squares of the centred vectors: of each dimension on the diagonal, of each sum of two dimensions above it."""
    dims = len(centre)

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, n = np.zeros((dims, dims), object), 0
        for batch in batches:
            y = whole_entries(batch.column(0), dims) - centre
            y, n = exact(y, 4 * len(y) * int(np.abs(y).max(initial=0))), n + len(y)
            for i in range(dims):
                both = y[:, i:] + y[:, i:i + 1]
                both[:, 0] = y[:, i]
                totals[i, i:] += (both * both).sum(axis=0).astype(object)
        i, j = np.triu_indices(dims)
        yield pa.RecordBatch.from_arrays([pa.array(i, pa.int32()), pa.array(j, pa.int32()), pa.array([n] * len(i), pa.int64()),
                                          pa.array(totals[i, j].tolist(), WHOLE)], ["i", "j", "n", "total"])

    squares = np.zeros((dims, dims), object)
    for r in add_up(vectors.mapInArrow(tally, "i int, j int, n long, total decimal(38,0)"), ["i", "j"]):
        squares[r["i"], r["j"]] = int(r["total"])
    return squares


@dataclass
class Whitening:
    """What was learnt from ``n`` vectors; ``n`` is 0 if there were none."""

    n: int
    centre: np.ndarray  # whole number below the mean of each dimension
    rest: np.ndarray  # sum of the centred entries of each dimension
    axes: np.ndarray  # one column per component, already divided by its spread
    explained: np.ndarray  # share of the whole variance
    identity_error: float  # largest difference between the whitened vectors' covariances and the identity matrix


def learn_whitening(vectors: DataFrame, column: str = "embedding", components: int = COMPONENTS) -> Whitening:
    """Exact covariances of the usable vectors in ``column`` and their leading components."""
    vectors = vectors.where(usable(column)).select(column)
    n, sums = sum_entries(vectors)
    dims = len(sums)
    if not n:
        return Whitening(0, sums, sums, np.zeros((0, 0)), np.zeros(0), 0.0)
    centre = sums // n
    rest = sums - n * centre
    squares = sum_squares(vectors.where(F.size(column) == dims), centre.astype(np.int64))
    # n times the squares less the square of the sum is n * n times the variance, in whole numbers.
    spread = n * squares - (rest[:, None] + rest) ** 2
    alone = n * squares.diagonal() - rest**2
    covariances = np.zeros((dims, dims))
    for i, j in zip(*np.triu_indices(dims)):
        covariances[i, j] = covariances[j, i] = (alone[i] if i == j else (spread[i, j] - alone[i] - alone[j]) // 2) / (n * n)
    values, vectors_ = np.linalg.eigh(covariances)
    values, axes = values[::-1][:components], vectors_[:, ::-1][:, :components]
    varied = values > 1e-12 * max(covariances.trace(), 1e-300)
    axes = np.where(varied, axes / np.sqrt(np.where(varied, values, 1)), 0)
    error = np.abs(axes.T @ covariances @ axes - np.diag(varied)).max()
    return Whitening(n, centre, rest, axes, np.where(varied, values, 0) / (covariances.trace() or 1), float(error))


def whiten(vectors: DataFrame, learnt: Whitening, column: str = "embedding") -> DataFrame:
    """Every usable row of ``vectors`` (vec_id, the vector, any other columns) in its leading components.

    Returns vec_id, whitened (one number per component; 0 where the vectors
    do not vary) and deviation: the squared distance from the mean, times the
    square of the number of vectors, as an exact whole number (NULL if 64 bits
    cannot hold it). Rows whose vector is NULL or empty, holds NULL, NaN or
    infinite entries (or ones beyond 2**50) or has another length than most are
    left out. Repeated rows count and stay. An empty table gives no rows.
    """
    n, centre, rest, dims = learnt.n, learnt.centre.astype(np.int64), learnt.rest.astype(np.int64), len(learnt.centre)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            y = whole_entries(batch.column(1), dims) - centre
            whitened = (y - rest / n) @ learnt.axes
            y = exact(y, dims * max(n, int(np.abs(y).max(initial=0))))
            squares, products = (y * y).sum(axis=1).astype(object), (y * rest).sum(axis=1).astype(object)
            deviation = n * n * squares - 2 * n * products + (learnt.rest**2).sum()
            starts = np.arange(0, whitened.size + 1, whitened.shape[1], dtype=np.int32)
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array([d if d < 2**63 else None for d in deviation], pa.int64()),
                pa.ListArray.from_arrays(starts, whitened.ravel())], ["vec_id", "deviation", "whitened"])

    fitting = vectors.where(usable(column) & (F.size(column) == dims) & F.lit(n > 0))
    return fitting.select(F.col("vec_id").cast("long"), column).mapInArrow(project, "vec_id long, deviation long, whitened array<double>")


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding in its leading whitened components, one row each, with the share of variance they explain."""
    vectors = read_table(spark, root, "embeddings")
    learnt = learn_whitening(vectors)
    explained = F.array(*[F.lit(float(x)) for x in learnt.explained]).cast("array<double>")
    rows = whiten(vectors, learnt).select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
    return rows.select("vec_id", (F.col("at") + 1).alias("component"), F.lit(learnt.n).cast("long").alias("n"), "deviation", "whitened",
                       F.element_at(explained, F.col("at") + 1).alias("explained"), F.lit(learnt.identity_error).alias("identity_error"))
