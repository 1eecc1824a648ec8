"""Exact retrieval against brute force, and the pipeline on tables with odd rows."""

from __future__ import annotations

import os

import numpy as np

import corpus_pipeline
from quotelake.llm import retrieval
from quotelake.llm.retrieval import F


def test_top_products_match_brute_force(spark):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(400, 8)) * rng.lognormal(sigma=1.5, size=(400, 1))
    vectors[50:60] = vectors[40]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(1000, None), (1001, [None] * 8), (1002, [float("nan")] * 8), (1003, [float("inf")] * 8), (1004, [0.0] * 8), (1005, [1.0])]
    table = spark.createDataFrame(rows, "id long, v array<double>").select("id", retrieval.scaled(F.col("v")).alias("vector"))
    found = retrieval.top_products(table, table.where("id % 20 = 0"), k=10).collect()
    usable = {i: np.floor(1024 * np.array(v)).astype(np.int64) for i, v in rows[:400] + [(1004, [0.0] * 8)]}
    want = []
    for q in range(0, 400, 20):
        best = sorted((-int(usable[q] @ v), i) for i, v in usable.items() if i != q)[:10]
        want += [(q, k, i, -s) for k, (s, i) in enumerate(best, 1)]
    assert sorted(map(tuple, found)) == want
    assert retrieval.top_products(table.limit(0), table).count() == 0


def test_pipeline_keeps_clean_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    kept = corpus_pipeline.run(spark, folder)
    assert 0.7 * documents.count() < kept.count() < documents.count()
    assert kept.where("not restored").count() == 0
