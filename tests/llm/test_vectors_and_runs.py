"""Whitening, product search and periodic runs against plain versions of themselves, on small tables made up for the test."""

import random

import numpy as np
from pyspark.sql import functions as F

from homestat.llm import periodic_runs, product_search, whitening

VECTORS = "vec_id long, embedding array<float>, row string, cell string, n string"  # the last three clash with names used inside
ODD = [(None, [1.0] * 6), (900, None), (901, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (902, [float("nan")] * 6), (903, [float("inf")] * 6),
       (904, []), (905, [1.0, 2.0])]


def embeddings(spark, rows):
    return spark.createDataFrame([(i, v, "x", "y", "z") for i, v in rows], VECTORS)


def clustered(n, seed=3):
    r = np.random.default_rng(seed)
    centres = r.normal(0, 1, (5, 6))
    return (centres[r.integers(0, 5, n)] + r.normal(0, 0.1, (n, 6))).astype(np.float32)


def test_whitened_vectors_are_uncorrelated(spark):
    x = clustered(300)
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(7, x[7].tolist())]
    table = embeddings(spark, [*rows, *ODD[1:]])
    learnt = whitening.learn_whitening(table, components=4)
    found = whitening.whiten(table, learnt).collect()
    whole = np.floor(1024 * np.array([v for _, v in rows], np.float64)).astype(np.int64)
    values = np.linalg.eigvalsh(np.cov(whole.T, bias=True))[::-1]
    assert learnt.n == len(found) == 301 and np.allclose(learnt.explained, values[:4] / values.sum()) and learnt.identity_error < 1e-9
    assert np.allclose(np.cov(np.array([r.whitened for r in found]).T, bias=True), np.eye(4), atol=1e-9)
    exact = {i: sum((301 * int(a) - int(s)) ** 2 for a, s in zip(w, whole.sum(axis=0))) for (i, _), w in zip(rows, whole)}
    assert {r.vec_id: r.deviation for r in found} == exact


def test_whitening_of_large_entries_equal_rows_and_empty_tables(spark):
    large = embeddings(spark, [(1, [2.0**40, 1.0]), (2, [-2.0**40, 1.0]), (3, [0.0, 1.0])])
    rows = whitening.whiten(large, whitening.learn_whitening(large)).collect()
    assert [round(r.whitened[0] ** 2, 9) for r in sorted(rows)] == [1.5, 1.5, 0] and all(r.whitened[1] == 0 for r in rows)
    assert all(r.deviation is None for r in rows if r.vec_id < 3)
    for few in ([], [(1, [1.0, 2.0])], [(1, [1.0, 2.0])] * 3):
        table = embeddings(spark, few)
        assert [r.whitened for r in whitening.whiten(table, whitening.learn_whitening(table)).collect()] == [[0, 0]] * len(few)


def test_best_products_equal_comparing_all(spark):
    x = clustered(240)
    x[100:130] = x[100]  # one vector many times
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(40, x[41].tolist())]
    whole = np.floor(256 * np.array([v for _, v in rows], np.float64)).astype(int)
    ids = np.array([i for i, _ in rows])
    expected = []
    for q in np.flatnonzero(ids % 20 == 0):
        scores = whole @ whole[q]
        order = [j for j in np.lexsort((ids, -scores)) if j != q][:3]
        expected += [(ids[q], k + 1, ids[j], scores[j]) for k, j in enumerate(order)]
    for part_rows, query_rows in ((50, 4), (1000, 1000)):
        found = product_search.best_products(embeddings(spark, [*rows, *ODD]), F.col("vec_id") % 20 == 0, 3, part_rows, query_rows)
        assert sorted(map(tuple, found.collect())) == sorted(expected)


def test_best_products_of_few_rows(spark):
    def found(rows):
        return sorted(map(tuple, product_search.best_products(embeddings(spark, rows), F.col("vec_id") == 0).collect()))
    assert found([]) == [] and found([(0, [1.0])]) == [] and found([(5, [1.0]), (6, [1.0])]) == []
    assert found([(0, [1.0]), (2, [1.0]), (1, [1.0]), (3, [2.0])]) == [(0, 1, 3, 131072), (0, 2, 1, 65536), (0, 3, 2, 65536)]


def test_far_nodes_are_dropped():
    r = np.random.default_rng(5)
    x = np.repeat(np.eye(8) * 1000, 500, axis=0) + r.normal(0, 1, (4000, 8))
    tree, queries = product_search.CoverTree(x), product_search.CoverTree(x[:100])
    leaves = [n for _, nodes, _ in product_search.leaf_pairs(queries, tree, np.full(100, 900_000.0)) for n in nodes]
    assert {int(tree.order[tree.start[n]]) // 500 for n in leaves} == {0}


def plain_runs(words):
    """Runs found by trying every period at every place, and the words that stay."""
    found = {}
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j + q - i >= max(6, 4 * q):
                found.setdefault((i, j + q), q)
            i = j + 1
    runs = sorted((s, e - s, q) for (s, e), q in found.items())
    gone = {k for s, n, q in runs for k in range(s + q, s + n)}
    return runs, " ".join(w for k, w in enumerate(words) if k not in gone)


def random_words(r):
    words = []
    for _ in range(r.randint(0, 6)):
        words += [r.choice("abcde"[:r.choice([1, 2, 3, 5])]) for _ in range(r.randint(1, 12))] * r.randint(1, 9)
    return words


def test_runs_equal_trying_every_period():
    r = random.Random(1)
    for _ in range(500):
        texts = [random_words(r) for _ in range(r.randint(1, 4))]
        assert list(periodic_runs.collapse_batch([r.choice([" ", "\n  ", "\t"]).join(w) for w in texts])) == [plain_runs(w) for w in texts]


def test_collapsed_documents(spark):
    schema = "doc_id long, text string, runs string, most string"
    texts = [(1, "so " + "é b " * 3000 + "end"), (1, "plain"), (None, None), (3, ""), (4, "a a a a a"), (5, "a " * 20 + "b " * 20 + "c d " * 10)]
    rows = periodic_runs.collapse_runs(spark.createDataFrame([(i, t, "x", "y") for i, t in texts], schema)).collect()
    found = sorted((r.doc_id or 0, r.collapsed, [tuple(x) for x in r.runs]) for r in rows)
    assert found == [(0, "", []), (1, "plain", []), (1, "so é b end", [(1, 6000, 2)]), (3, "", []), (4, "a a a a a", []),
                     (5, "a b c d", [(0, 20, 1), (20, 20, 1), (40, 20, 2)])]
    summaries = {r.doc_id: r for r in periodic_runs.run_summaries(spark.createDataFrame([(i, t, "x", "y") for i, t in texts[2:]], schema)).collect()}
    assert (summaries[5].start, summaries[5].length, summaries[5].period, summaries[5].exponent_milli) == (0, 20, 1, 20000)
    assert summaries[3].start is None and summaries[3].n_runs == 0
    assert periodic_runs.collapse_runs(spark.createDataFrame([], schema)).count() == 0
