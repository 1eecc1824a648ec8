"""Clustering, whitening and line removal against brute force.

Vectors and texts are made up for the tests and include odd rows.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from quotelake.llm import clustering, lines, whitening
from quotelake.llm.retrieval import scaled

BIG = (1 << 60) + 1
VECTORS = "id long, v array<double>, cluster string, turned int"


@pytest.fixture(scope="module")
def vectors():
    """Vectors of six components: ties, copies, null ids and unusable rows."""
    rng = np.random.default_rng(11)
    usable = [(i, row.tolist()) for i, row in enumerate(rng.normal(size=(300, 6)) * [5, 3, 1, 1, .5, .1])]
    usable += [(1000 + i, usable[7][1]) for i in range(60)] + [(BIG, usable[3][1]), (None, usable[4][1])]
    odd = [(2000, None), (2001, []), (2002, [1.0] * 5), (2003, [None] * 6), (2004, [float("nan")] * 6), (2005, [float("-inf")] * 6)]
    return usable, odd


def table(spark, rows, scale):
    rows = [(i, v, "x", 1) for i, v in rows]
    return spark.createDataFrame(rows, VECTORS).withColumn("vector", scaled(F.col("v"), scale))


def test_clusters_match_plain_lloyd(spark, vectors):
    usable, odd = vectors
    rows = table(spark, usable + odd, 1024)
    found, centroids = clustering.cluster_vectors(rows, rows.where("id IN (3, 7, 8, 1005)").orderBy("id"), 5, 6)
    x = np.floor(1024 * np.array([v for _, v in usable])).astype(int)
    want = x[[3, 7, 8, 7]].copy()  # two equal centroids: the second stays empty
    for _ in range(5):
        cluster = ((x[:, None] - want) ** 2).sum(2).argmin(1)
        for c in set(cluster):
            want[c] = x[cluster == c].sum(0) // (cluster == c).sum()
    distance = ((x[:, None] - want) ** 2).sum(2)
    assert (centroids == want).all()
    expected = Counter(zip([i for i, _ in usable], distance.argmin(1).tolist(), distance.min(1).tolist()))
    assert Counter(map(tuple, found.collect())) == expected


def test_clusters_of_nothing(spark, vectors):
    rows = table(spark, vectors[1], 1024)
    found, centroids = clustering.cluster_vectors(rows, rows, 5, 6)
    assert found.count() == 0 and len(centroids) == 0


def test_whitening_matches_dense_eigenvectors(spark, vectors):
    usable, odd = vectors
    found = whitening.whitened(table(spark, usable + odd, 256), 4).toPandas()
    x = np.floor(256 * np.array([v for _, v in usable]))
    distinct = np.unique(x, axis=0)
    values, axes = np.linalg.eigh(np.cov(distinct.T, bias=True))
    values, axes = values[::-1], axes[:, ::-1]
    want = (x - distinct.mean(0)) @ axes[:, :4] / np.sqrt(values[:4])
    got = {(None if np.isnan(i) else int(i), c): w for i, c, w in zip(found["id"], found["component"], found["whitened"])
           if i != float(BIG)}
    assert found["identity_error"].max() < 1e-9 and set(found["n"]) == {len(distinct)}
    assert len(found) == 4 * len(usable)
    for c in range(4):
        sign = np.sign(want[0, c] * got[0, c + 1])
        for (i, _), w in zip(usable, want):
            assert i == BIG or abs(got[i, c + 1] - sign * w[c]) < 1e-9
    exact = ((len(distinct) * x - distinct.sum(0)) ** 2).sum(1).astype(int)
    assert set(found["deviation"]) == set(exact.tolist())
    assert found.loc[found["component"] == 1, "explained"].iloc[0] == pytest.approx(values[0] / values.sum())


def test_whitening_keeps_large_ids(spark, vectors):
    found = whitening.whitened(table(spark, vectors[0], 256), 2)
    assert found.where(F.col("id") == BIG).count() == 2


def test_whitening_without_variance(spark, vectors):
    assert whitening.whitened(table(spark, vectors[1][:2], 256)).count() == 0
    assert whitening.whitened(table(spark, [(1, [1.0, 2.0])] * 3, 256)).count() == 0
    line = [(i, [float(i), 2.0 * i, 3.0]) for i in range(9)]
    assert {r.component for r in whitening.whitened(table(spark, line, 256)).collect()} == {1}


def test_slicing_counts_and_repeated_eigenvalues():
    rng = np.random.default_rng(2)
    turn = np.linalg.qr(rng.normal(size=(12, 12)))[0]
    values = np.array([9, 9, 9, 5, 4.999999, 3, 2, 1, 1, .5, 0, 0])
    matrix = turn @ np.diag(values) @ turn.T
    for shift in (-1, .3, .7, 1.5, 4.9999995, 6, 10):
        assert whitening.negative_pivots(matrix - shift * np.eye(12)) == (values < shift).sum()
    assert whitening.negative_pivots(np.array([[0.0, 1.0], [1.0, 0.0]])) == 1
    found, axes = whitening.leading_components(matrix, 6)
    assert np.allclose(found, values[:6], atol=1e-10)
    assert np.allclose(axes.T @ axes, np.eye(6), atol=1e-10)
    assert np.allclose(matrix @ axes, axes * found, atol=1e-8)


def test_common_lines_are_dropped_everywhere(spark):
    rng = np.random.default_rng(4)
    pool = [f"Line {i} of é text" for i in range(40)]
    texts = ["\n".join(rng.choice(pool, rng.integers(0, 9))) for _ in range(60)]
    texts += [None, "", "\n\n", " \t\v\n \n", "\n".join(f" \t{p.upper().replace('É', 'é')} \r" for p in pool), "x\n" * 50_000 + "end"]
    rows = [(i, t, 1, 2, "a") for i, t in enumerate(texts)] + [(3, "x", 1, 2, "a"), (None, "x", 1, 2, "a")] * 5
    documents = spark.createDataFrame(rows, "doc_id long, text string, n_lines int, places int, version string")

    def key(line):
        return line.strip(" \t\n\v\f\r").translate({c: c + 32 for c in range(65, 91)})

    held = Counter(k for _, text, *_ in rows for k in {key(line) for line in (text or "").split("\n")} if k)
    want = Counter()
    for doc_id, text, *_ in rows:
        every = (text or "").split("\n")
        kept = [line for line in every if held[key(line)] < 10]
        want[doc_id, None if text is None else "\n".join(kept), len(every), len(every) - len(kept)] += 1
    assert Counter(map(tuple, lines.without_common_lines(documents).collect())) == want
    assert lines.without_common_lines(documents.limit(0)).count() == 0


def test_runs_add_up_over_levels(spark):
    index = lines.LineRuns(spark, 10)
    for batch in range(9):
        index.add(spark.range(100).selectExpr("id AS high", "-id AS low", f"IF(id < 50, 2L, {batch % 2}L) AS documents"))
    assert {r.high for r in index.common().collect()} == set(range(50))
