"""Exact search for the vectors with the largest inner products, with two cover trees.

Vectors are dealt out by their nearest pivot, so that neighbours end up in the
same part. Inside a part the queries form one cover tree and the data another,
and both are walked together: a pair of nodes is dropped once its radii prove
that no vector of the one can reach the worst k-th score among the queries of
the other. Every query first searches the part it lies in itself; the scores
found there let it skip whole parts far away.

Nothing is approximate: without structure in the data fewer nodes are dropped
and the search takes longer, but finds the same rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from homestat.llm.tables import read_table, stored
from homestat.llm.whitening import usable

SCALE = 256
PART_ROWS = 8192  # data vectors searched at once
QUERY_ROWS = 4096  # queries that search them at once
MAX_PIVOTS = 1024
LEAF_ROWS = 64
MAX_CHILDREN = 16


def whole_entries(vectors: pd.Series) -> np.ndarray:
    """Vectors as rows of whole numbers."""
    return np.floor(SCALE * np.stack(vectors.to_numpy()).astype(np.float64))


class CoverTree:
    """Vectors in nested groups, each around one of its members with a covering radius.

    ``order`` lists the vectors so that every node is the range ``start`` to
    ``end`` of it; ``child`` and ``children`` give a node's first child and their
    number, 0 for a leaf.
    """

    def __init__(self, vectors: np.ndarray):
        order, ranges, centres, radii = np.arange(len(vectors)), [(0, len(vectors))], [], []
        self.child, self.children = [], []
        for start, end in ranges:  # grows while it is read
            mine = order[start:end]
            x = vectors[mine]
            near = np.linalg.norm(x - x[0], axis=1)
            radius, owner, picked = near.max(), np.zeros(len(x), int), 1
            centres.append(x[0])
            radii.append(radius)
            self.child.append(len(ranges))
            if len(x) > LEAF_ROWS and radius > 0:
                # Children lie as far apart as possible, until all vectors are within half the radius of one.
                while picked < MAX_CHILDREN and near.max() > radius / 2:
                    far = np.linalg.norm(x - x[near.argmax()], axis=1)
                    owner[far < near] = picked
                    near, picked = np.minimum(near, far), picked + 1
                order[start:end] = mine[np.argsort(owner, kind="stable")]
                edges = start + np.concatenate(([0], np.cumsum(np.bincount(owner, minlength=picked))))
                ranges += [(a, b) for a, b in zip(edges[:-1].tolist(), edges[1:].tolist()) if a < b]
            self.children.append(len(ranges) - self.child[-1])
        self.order, self.centres, self.radii = order, np.array(centres), np.array(radii)
        self.start, self.end = np.array(ranges).T
        self.child, self.children = np.array(self.child), np.array(self.children)
        lengths = np.linalg.norm(vectors[order], axis=1)
        self.longest = np.array([lengths[a:b].max() for a, b in ranges])


def largest_product(a: np.ndarray, b: np.ndarray, ra: np.ndarray, rb: np.ndarray, la: np.ndarray, lb: np.ndarray) -> np.ndarray:
    """Upper bound for the inner product of vectors around centres ``a`` and ``b``, row by row, from their radii and greatest lengths."""
    by_angle = (a * b).sum(axis=-1) + ra * np.linalg.norm(b, axis=-1) + rb * np.linalg.norm(a, axis=-1) + ra * rb
    gap = np.maximum(np.linalg.norm(a - b, axis=-1) - ra - rb, 0)
    by_distance = (la**2 + lb**2 - gap**2) / 2
    return np.minimum(by_angle, by_distance) * (1 + 1e-9) + 1e-9 * la * lb + 1e-6  # above what rounding can lose


def leaf_pairs(queries: CoverTree, data: CoverTree, least: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Query leaves, each with the data leaves that may hold a score of ``least`` or more, and their bounds, largest first."""
    worst = np.array([least[a:b].min() for a, b in zip(queries.start, queries.end)])
    a, b, done = np.zeros(1, int), np.zeros(1, int), []
    while len(a):
        bound = largest_product(queries.centres[a], data.centres[b], queries.radii[a], data.radii[b], queries.longest[a], data.longest[b])
        a, b, bound = a[bound >= worst[a]], b[bound >= worst[a]], bound[bound >= worst[a]]
        leaf = (queries.children[a] == 0) & (data.children[b] == 0)
        done.append((a[leaf], b[leaf], bound[leaf]))
        a, b = a[~leaf], b[~leaf]
        # The wider node is replaced by its children.
        left = (queries.children[a] > 0) & ((data.children[b] == 0) | (queries.radii[a] > data.radii[b]))
        n = np.where(left, queries.children[a], data.children[b])
        step = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        left, a, b = np.repeat(left, n), np.repeat(a, n), np.repeat(b, n)
        a, b = np.where(left, queries.child[a] + step, a), np.where(left, b, data.child[b] + step)
    a, b, bound = (np.concatenate(x) for x in zip(*done))
    order = np.lexsort((-bound, a))
    edges = np.flatnonzero(np.diff(a[order], prepend=-1, append=-1)) if len(a) else []
    for i, j in zip(edges[:-1], edges[1:]):
        yield int(a[order[i]]), b[order[i:j]], bound[order[i:j]]


def search_part(data: pd.DataFrame, queries: pd.DataFrame, k: int, step: int = 2048) -> pd.DataFrame:
    """The ``k`` best rows of ``data`` for each query, of those that reach its ``least`` score; ties go to the smaller vec_id."""
    data = data.sort_values("vec_id")
    x, q = whole_entries(data["embedding"]), whole_entries(queries["embedding"])
    least, rows, ids = queries["least"].to_numpy(np.float64), data["row"].to_numpy(), data["vec_id"].to_numpy()
    if np.abs(x).max() * np.abs(q).max() * x.shape[1] >= 2**53:  # beyond what doubles hold exactly
        exact_x, exact_q = x.astype(np.int64), q.astype(np.int64)
    else:
        exact_x, exact_q = x, q
    trees = CoverTree(q), CoverTree(x)
    out = []
    for leaf, nodes, bounds in leaf_pairs(*trees, least[trees[0].order]):
        mine = trees[0].order[trees[0].start[leaf]:trees[0].end[leaf]]
        best = [(np.empty(0), np.empty(0, int)) for _ in mine]
        kth = least[mine].copy()
        at = 0
        while at < len(nodes) and bounds[at] >= kth.min():
            upto = at + 1 + int(np.searchsorted(np.cumsum(trees[1].end[nodes[at:]] - trees[1].start[nodes[at:]]), step))
            places = np.sort(np.concatenate([trees[1].order[trees[1].start[n]:trees[1].end[n]] for n in nodes[at:upto]]))
            scores = exact_q[mine] @ exact_x[places].T
            for i, query in enumerate(mine):
                good = np.flatnonzero((scores[i] >= kth[i]) & (rows[places] != queries["row"].iat[query]))
                if len(good) > k:
                    good = good[scores[i, good] >= np.partition(scores[i, good], -k)[-k]]
                score, place = np.append(best[i][0], scores[i, good]), np.append(best[i][1], places[good])
                first = np.lexsort((place, -score))[:k]
                best[i] = score[first], place[first]
                if len(first) == k:
                    kth[i] = max(kth[i], best[i][0][-1])
            at = upto
        out += [(queries["row"].iat[query], ids[p], int(s)) for query, (score, place) in zip(mine, best) for s, p in zip(score, place)]
    return pd.DataFrame(out, columns=["row", "match_id", "score"])


def best_products(vectors: DataFrame, is_query: Column, k: int = 5, part_rows: int = PART_ROWS, query_rows: int = QUERY_ROWS) -> DataFrame:
    """For every row of ``vectors`` (vec_id, embedding, any other columns) that ``is_query``, the ``k`` other rows with the largest inner product.

    Entries are scaled to whole numbers first, so scores are exact. Returns
    query_id, rank (from 1), vec_id and score; equal scores go to the smaller
    vec_id. Repeated rows are rows of their own: each is found, and each asks.
    Rows without vec_id, and vectors that are NULL or empty, hold NULL, NaN or
    infinite entries or have another length than most take no part. With fewer
    than ``k`` other rows all are returned; an empty table gives no rows.
    """
    rows = stored(vectors.where(F.col("vec_id").isNotNull() & usable("embedding")).select(
        F.monotonically_increasing_id().alias("row"), "vec_id", "embedding", F.coalesce(is_query, F.lit(False)).alias("asks")), "vectors")
    lengths = rows.groupBy(F.size("embedding").alias("dims")).count().orderBy(F.desc("count"), F.desc("dims")).first()
    dims, total = lengths or (0, 0)
    rows = rows.where(F.size("embedding") == dims)
    wanted = min(MAX_PIVOTS, -(-total // part_rows))
    sample = rows.orderBy(F.xxhash64("row"), "row").limit(wanted).toPandas()  # at most MAX_PIVOTS vectors
    pivots = whole_entries(sample["embedding"]) if len(sample) else np.zeros((1, dims))

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            x = whole_entries(batch["embedding"])
            gaps = (x**2).sum(axis=1)[:, None] + (pivots**2).sum(axis=1) - 2 * x @ pivots.T
            cell = gaps.argmin(axis=1)
            yield batch.assign(cell=cell, reach=np.linalg.norm(x - pivots[cell], axis=1), long=np.linalg.norm(x, axis=1))

    placed = stored(rows.mapInPandas(place, "row long, vec_id long, embedding array<double>, asks boolean, cell int, reach double, long double"), "placed-vectors")
    # At most one row per pivot.
    cells = placed.groupBy("cell").agg(F.count("*").alias("n"), F.max("reach").alias("reach"), F.max("long").alias("long"),
                                       F.count_if("asks").alias("queries")).toPandas().set_index("cell").sort_index()
    turns = max(1, -(-int(cells["queries"].sum()) // query_rows))
    pieces = F.element_at(F.array(*[F.lit(-(-int(cells["n"].get(c, 1)) // part_rows)) for c in range(len(pivots))]), F.col("cell") + 1)
    part = ["cell", "piece", "turn"]
    data = placed.select("cell", F.pmod(F.xxhash64("row"), pieces).cast("int").alias("piece"), F.explode(F.sequence(F.lit(0), F.lit(turns - 1))).alias("turn"),
                         "row", "vec_id", "embedding")
    asked = placed.where("asks").select(F.col("cell").alias("home"), F.pmod(F.xxhash64("row"), pieces).cast("int").alias("home_piece"),
                                        F.pmod(F.xxhash64("row"), F.lit(turns)).cast("int").alias("turn"), F.col("row"), "embedding", "reach")

    def search(visits: DataFrame) -> DataFrame:
        found = data.groupBy(*part).cogroup(visits.select(*part, "row", "embedding", "least").groupBy(*part)).applyInPandas(
            lambda d, q: search_part(d, q, k) if len(d) and len(q) else pd.DataFrame({"row": [], "match_id": [], "score": []}, dtype="int64"),
            "row long, match_id long, score long")
        return stored(found, "scores")

    at_home = search(asked.select(F.col("home").alias("cell"), F.col("home_piece").alias("piece"), "turn", "row", "embedding", F.lit(float("-inf")).alias("least")))
    kth = at_home.groupBy("row").agg(F.when(F.count("*") >= k, F.min("score")).cast("double").alias("least"))
    asked = stored(asked.join(kth, "row", "left").fillna(float("-inf"), ["least"]), "queries")
    # Which cells can hold a better score for the queries of a cell: at most one row per pivot.
    asking = asked.groupBy("home").agg(F.min("least").alias("least"), F.max("reach").alias("reach")).toPandas()
    near = []
    for home, least, reach in asking.itertuples(index=False):
        bound = largest_product(pivots[home], pivots[cells.index], reach, cells["reach"].to_numpy(), cells["long"][home], cells["long"].to_numpy())
        near.append((int(home), [int(c) for c in cells.index[bound >= least]]))
    visited = placed.sparkSession.createDataFrame(near, "home int, cells array<int>")
    visits = asked.join(F.broadcast(visited), "home").withColumn("cell", F.explode("cells")).withColumn("piece", F.explode(F.sequence(F.lit(0), pieces - 1)))
    found = at_home.unionByName(search(visits.where("cell <> home OR piece <> home_piece")))
    best = Window.partitionBy("row").orderBy(F.desc("score"), "match_id")
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    ids = rows.where("asks").select("row", F.col("vec_id").alias("query_id"))
    return ranked.join(ids, "row").select("query_id", "rank", F.col("match_id").alias("vec_id"), "score")


def best_matches(spark: SparkSession, root: str) -> DataFrame:
    """For every fiftieth embedding, the five others with the largest inner product."""
    return best_products(read_table(spark, root, "embeddings"), F.col("vec_id") % 50 == 0)
