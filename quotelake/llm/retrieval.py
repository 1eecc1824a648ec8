"""Exact top-k search by inner product, with norm buckets.

Candidates are grouped by length.  In a bucket of vectors no longer than
``l``, only those within a certain cosine of the query can reach its current
k-th best score; that local threshold decides how the bucket is pruned.  A
loose one lets the vectors' lengths decide alone, a strict one confines the
coordinates in which the query is strongest.  Products of the survivors are
then computed in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotelake.llm.common import read, saved

#: Queries that meet the candidates in one pass, and candidates per bucket.
QUERY_ROWS, BUCKET_ROWS = 4096, 2048
#: Above this cosine, coordinates prune more than lengths do.
STRICT = 0.3
#: Coordinates of a query that are tried for pruning.
FOCUS = 3


def scaled(vector: Column, scale: int = 1024) -> Column:
    """Components as ``floor(scale * x)``, or null for a vector that is null or
    holds a null, infinite or NaN component."""
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x.cast("double")) == float("inf")))
    return F.when(~odd, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


class Best:
    """The k best candidates of every query so far."""

    def __init__(self, queries: int, k: int) -> None:
        self.k = k
        self.scores = np.full((queries, k), -np.iinfo(np.int64).max)
        self.ids = np.full((queries, k), np.iinfo(np.int64).max)

    def add(self, query: int, scores: np.ndarray, ids: np.ndarray) -> None:
        scores, ids = np.append(self.scores[query], scores), np.append(self.ids[query], ids)
        top = np.lexsort((ids, -scores))[:self.k]
        self.scores[query], self.ids[query] = scores[top], ids[top]


def products(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Exact integer inner products, in floating point where that is exact."""
    if np.abs(vectors).max(initial=0) * float(np.abs(query).max(initial=0)) * len(query) < 2**53:
        return (vectors.astype(float) @ query.astype(float)).astype(np.int64)
    return vectors @ query


def search_bucket(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray,
                  floor: np.ndarray, best: Best) -> None:
    """Add a bucket's candidates to ``best``.  ``floor`` holds scores that the
    k-th best of each query is known to reach."""
    lengths = np.sqrt((vectors.astype(float) ** 2).sum(axis=1))
    order = np.argsort(-lengths)
    ids, vectors, lengths = ids[order], vectors[order], lengths[order]
    unit = vectors / np.maximum(lengths, 1e-300)[:, None]
    for q, query in enumerate(queries):
        norm = float(np.sqrt((query.astype(float) ** 2).sum()))
        least = float(max(floor[q], best.scores[q, -1]))
        reach = norm * lengths[0]
        cosine = least / reach if reach else -1.0
        if cosine > 1 + 1e-9 or (reach == 0 and least > 0):
            continue
        if cosine <= 0:
            kept = np.arange(len(ids))
        else:  # lengths are sorted: the longest ones can reach the score
            kept = np.arange(np.searchsorted(-lengths * norm, -least * (1 - 1e-9), side="right"))
        if cosine > STRICT and len(kept):
            direction, cosine = query / norm, min(cosine, 1.0)
            for f in np.argsort(-np.abs(direction))[:FOCUS]:
                middle = direction[f] * cosine
                slack = np.sqrt(max(0.0, (1 - direction[f] ** 2) * (1 - cosine**2))) + 1e-9
                x = unit[kept, f]
                low = middle - slack if direction[f] > -cosine else -1.0
                high = middle + slack if direction[f] < cosine else 1.0
                kept = kept[(x >= low) & (x <= high)]
        kept = kept[ids[kept] != query_ids[q]]
        if len(kept):
            best.add(q, products(vectors[kept], query), ids[kept])


def stacked(rows: pd.Series) -> np.ndarray:
    return np.array([np.asarray(x) for x in rows], np.int64)


def top_products(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` candidates with the highest inner product for every query.

    Both tables have a long ``id`` and an ``array<long>`` ``vector``.  Null
    vectors and ids take no part, a query never meets its own id, and only
    vectors of equal dimension are compared.  Returns ``query_id``, ``rank`` from
    1, ``id`` and ``score``; ties go to the smaller id.  Repeated rows of the
    candidates each count.

    Queries are taken in blocks of bounded size, each of which passes over all
    candidates; tasks return ``k`` candidates per query.
    """
    spark = vectors.sparkSession
    usable = "id IS NOT NULL AND vector IS NOT NULL"
    # The longest vectors first, so that later buckets meet a high k-th score.
    length = F.aggregate("vector", F.lit(0.0), lambda a, x: a + x.cast("double") * x)
    vectors = saved(vectors.where(usable).select("id", "vector", length.alias("length"))
                    .repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "id")
                    .sortWithinPartitions(F.size("vector"), F.desc("length")), "vectors")
    found = spark.createDataFrame([], "query_id long, id long, score long")
    for query_ids, block in query_blocks(queries.where(usable)):
        same = vectors.where(F.size("vector") == block.shape[1])
        first = same.orderBy(F.desc("length"), "id").limit(BUCKET_ROWS).toPandas()
        seed = Best(len(block), k)
        if len(first):
            search_bucket(first["id"].to_numpy(), stacked(first["vector"]), query_ids, block, seed.scores[:, -1], seed)

        def search(batches: Iterator[pd.DataFrame], query_ids: np.ndarray = query_ids, block: np.ndarray = block,
                   floor: np.ndarray = seed.scores[:, -1].copy()) -> Iterator[pd.DataFrame]:
            best = Best(len(block), k)
            for batch in batches:
                for i in range(0, len(batch), BUCKET_ROWS):
                    rows = batch.iloc[i:i + BUCKET_ROWS]
                    search_bucket(rows["id"].to_numpy(), stacked(rows["vector"]), query_ids, block, floor, best)
            real = best.ids.ravel() != np.iinfo(np.int64).max
            yield pd.DataFrame({"query_id": np.repeat(query_ids, k)[real], "id": best.ids.ravel()[real],
                                "score": best.scores.ravel()[real]})

        # Saved, so that the driver lets go of this block before it takes the next.
        found = found.union(saved(same.select("id", "vector").mapInPandas(search, found.schema), "best"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")


def query_blocks(queries: DataFrame) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Queries in blocks of equal dimension and bounded size; a repeated query id
    keeps one row."""
    rows = queries.dropDuplicates(["id"]).orderBy(F.size("vector"), "id")
    ids, block = [], []
    for row in rows.select("id", "vector").toLocalIterator():
        if block and (len(block) == QUERY_ROWS or len(block[0]) != len(row["vector"])):
            yield np.array(ids), np.array(block, np.int64)
            ids, block = [], []
        ids.append(row["id"])
        block.append(row["vector"])
    if block:
        yield np.array(ids), np.array(block, np.int64)


def run_nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Ten best inner products of every hundredth vector against all others."""
    vectors = read(spark, folder, "embeddings").select(F.col("vec_id").alias("id"), scaled(F.col("embedding")).alias("vector"))
    found = top_products(vectors, vectors.where("id % 100 = 0"))
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")
