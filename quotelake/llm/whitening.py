"""Whitening of vectors on their leading principal components.

The eigenvalues of the covariance are isolated by spectrum slicing: the signs
in an LDLᵀ factorization of the covariance less a shift tell how many
eigenvalues lie below that shift.  Once an interval holds just the wanted one,
Rayleigh quotient iteration converges to it cubically, and the counts at the
interval's ends certify which one it is.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.llm.common import read, saved
from quotelake.llm.moments import stacked, totals
from quotelake.llm.retrieval import scaled

#: Components up to this size have exact sums in 64 bits.
LARGEST = 1 << 31
#: Eigenvalues below this share of the total variance count as zero.
NO_VARIANCE = 1e-12


def negative_pivots(matrix: np.ndarray) -> int:
    """Negative eigenvalues of a symmetric matrix, from the signs of its LDLᵀ
    factorization with pivots of one or two rows."""
    count = 0
    while len(matrix):
        size = np.abs(matrix)
        p = int(size.diagonal().argmax())
        i, j = np.unravel_index((size - np.diag(size.diagonal())).argmax(), size.shape)
        if size[p, p] >= 0.64 * size[i, j]:
            if size[p, p] == 0:
                return count
            pivot = [p]
            count += int(matrix[p, p] < 0)
        else:  # a pair with a large off-diagonal entry has one negative eigenvalue
            pivot = [int(i), int(j)]
            count += 1
        kept = np.delete(np.arange(len(matrix)), pivot)
        side = matrix[np.ix_(kept, pivot)]
        matrix = matrix[np.ix_(kept, kept)] - side @ np.linalg.solve(matrix[np.ix_(pivot, pivot)], side.T)
    return count


def iterated(matrix: np.ndarray, shift: float, known: np.ndarray, size: float) -> tuple[float, np.ndarray]:
    """Rayleigh quotient iteration from ``shift``, kept orthogonal to ``known`` vectors."""
    eye = np.eye(len(matrix))
    vector = np.random.default_rng(0).normal(size=len(matrix))
    value, best = shift, np.inf
    for step in range(30):
        try:
            new = np.linalg.solve(matrix - value * eye, vector)
        except np.linalg.LinAlgError:
            new = np.linalg.solve(matrix - (value + 1e-15 * size) * eye, vector)
        for _ in range(2):
            new = new - known @ (known.T @ new)
            new = new / np.linalg.norm(new)
        quotient = float(new @ matrix @ new)
        error = np.linalg.norm(matrix @ new - quotient * new)
        if error >= best and error <= 1e-12 * size:
            break
        vector, best = new, error
        if step >= 2:  # the first steps only pick the eigenvector next to the shift
            value = quotient
    return float(vector @ matrix @ vector), vector


def leading_components(matrix: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` largest eigenvalues of a covariance, falling, and their unit
    eigenvectors as columns.  Those without variance are left out."""
    size = float(np.abs(matrix).sum(1).max(initial=0))
    eye = np.eye(len(matrix))

    def above(shift: float) -> int:
        return negative_pivots(shift * eye - matrix)

    values, vectors = [], np.empty((len(matrix), 0))
    for number in range(1, min(k, len(matrix)) + 1):
        low, high = NO_VARIANCE * float(np.trace(matrix)), 1.01 * size
        held, over = above(low), 0
        if held < number:
            break
        while True:
            middle = (low + high) / 2
            tight = high - low <= 1e-13 * size  # equal eigenvalues can't be told apart
            if tight or (held == number and over == number - 1):
                value, vector = iterated(matrix, middle, vectors, size)
                if tight or low <= value <= high:
                    break
            count = above(middle)
            if count >= number:
                low, held = middle, count
            else:
                high, over = middle, count
        values.append(value)
        vectors = np.column_stack([vectors, vector])
    return np.array(values), vectors


def deviations(x: np.ndarray, n: int, sums: np.ndarray) -> list[int | None]:
    """Per row, the exact sum of ``(n * x - sums) ** 2``; null beyond 64 bits."""
    if len(sums) * (n * float(np.abs(x).max()) + float(np.abs(sums).max())) ** 2 < 2.0 ** 62:
        return ((n * x - sums) ** 2).sum(1).tolist()
    exact = ((x.astype(object) * n - sums.astype(object)) ** 2).sum(1)
    return [int(v) if v < 1 << 63 else None for v in exact]


def whitened(vectors: DataFrame, k: int = 4) -> DataFrame:
    """Coordinates of every vector on the first ``k`` principal components, each
    divided by its standard deviation.

    ``vectors`` has ``id`` and ``vector`` (``array<long>``).  Mean and covariance
    are taken over the distinct vectors, so copies weigh once; every row is
    returned, repeated ones and null ids too.  Vectors that are null, of another
    length than the longest, or hold a null or a component beyond ``LARGEST`` take
    no part.  Returns a row per vector and component with variance: ``id``,
    ``component`` from 1, ``n`` distinct vectors, ``deviation``, ``whitened``,
    ``explained`` variance and ``identity_error``, the largest entry by which the
    covariance of the result differs from the identity.  Empty or constant tables
    give no rows.  The driver holds one covariance matrix.
    """
    schema = ("id long, component int, n long, deviation long, whitened double, explained double,"
              " identity_error double")
    fits = F.forall("vector", lambda x: F.coalesce(F.abs(x) <= LARGEST, F.lit(False)))
    vectors = vectors.where(fits).select("id", "vector")
    dimensions = vectors.agg(F.max(F.size("vector"))).first()[0] or 0
    vectors = vectors.where(F.size("vector") == dimensions)
    distinct = saved(vectors.select("vector").distinct(), "distinct-vectors")

    def sizes(batch: pd.DataFrame) -> np.ndarray:
        x = stacked(batch["vector"])
        return np.append(x.sum(0), len(x))

    *sums, n = totals(distinct, sizes, "long").tolist() or [0]
    sums = np.array(sums, np.int64)
    mean = sums / max(n, 1)

    def spread(batch: pd.DataFrame) -> np.ndarray:
        x = stacked(batch["vector"]) - mean
        return (x.T @ x).ravel()

    covariance = (totals(distinct, spread) / n).reshape(dimensions, -1) if dimensions else np.empty((0, 0))
    values, axes = leading_components(covariance, k)
    if not len(values):
        return vectors.sparkSession.createDataFrame([], schema)
    axes = axes / np.sqrt(values)

    def products(batch: pd.DataFrame) -> np.ndarray:
        w = (stacked(batch["vector"]) - mean) @ axes
        return (w.T @ w).ravel()

    error = float(np.abs(totals(distinct, products) / n - np.eye(len(values)).ravel()).max())
    explained = values / np.trace(covariance)

    @F.pandas_udf("deviation long, whitened array<double>")
    def project(vector: pd.Series) -> pd.DataFrame:
        if vector.empty:
            return pd.DataFrame({"deviation": [], "whitened": []})
        x = stacked(vector)
        return pd.DataFrame({"deviation": pd.Series(deviations(x, n, sums), dtype="Int64"),
                             "whitened": list((x - mean) @ axes)})

    found = vectors.select("id", project("vector").alias("p"))
    found = found.select("id", F.posexplode("p.whitened").alias("at", "whitened"), "p.deviation")
    shares = F.array(*[F.lit(float(v)) for v in explained])
    return found.select("id", (F.col("at") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation",
                        "whitened", F.get(shares, F.col("at")).alias("explained"), F.lit(error).alias("identity_error"))


def run_whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """All embeddings, in steps of 1/256, on their four leading components."""
    vectors = read(spark, folder, "embeddings").select(
        F.col("vec_id").alias("id"), scaled(F.col("embedding"), 256).alias("vector"))
    return whitened(vectors).withColumnRenamed("id", "vec_id")
