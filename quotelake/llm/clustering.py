"""Exact k-means on integer vectors, with distances bounded in rotated coordinates.

Vectors are rotated onto the principal axes of the table.  The leading
coordinates and the length of the remainder are stored beside each vector.
For a vector and a centroid, the squared distance of the leading coordinates
plus the squared difference of the remainders' lengths never exceeds their
squared distance, so most centroids are ruled out in a few operations.  The
others are verified in integers, which makes ties and results exact.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.llm.common import read, saved
from quotelake.llm.moments import stacked, totals
from quotelake.llm.retrieval import scaled

#: Principal axes whose coordinates are stored.
LEADING = 12
#: Components up to this size have squared distances that fit 64 bits.
LARGEST = 1 << 27
#: Share of the squared lengths by which rounding may raise a bound.
ROUNDING = 1e-9


def usable(vectors: DataFrame, dimensions: int) -> DataFrame:
    """Rows whose ``vector`` has the wanted length and no null or oversized component."""
    fits = F.forall("vector", lambda x: F.coalesce(F.abs(x) <= LARGEST, F.lit(False)))
    return vectors.where((F.size("vector") == dimensions) & fits)


def principal_axes(vectors: DataFrame, dimensions: int) -> tuple[np.ndarray, np.ndarray]:
    """Mean of all vectors, and the axes of their covariance, the widest first."""
    def measure(batch: pd.DataFrame) -> np.ndarray:
        x = stacked(batch["vector"]).astype(float)
        return np.concatenate([[len(x)], x.sum(0), (x.T @ x).ravel()])

    sums = totals(vectors, measure)
    mean = sums[1:dimensions + 1] / sums[0]
    spread = sums[dimensions + 1:].reshape(dimensions, dimensions) / sums[0] - np.outer(mean, mean)
    return mean, np.linalg.eigh(spread)[1][:, ::-1]


def rotated(x: np.ndarray, mean: np.ndarray, axes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Leading coordinates of the rows of ``x``, and the lengths of what remains."""
    y = (x - mean) @ axes
    return y[:, :LEADING], np.sqrt((y[:, LEADING:] ** 2).sum(1))


def nearest(x: np.ndarray, lead: np.ndarray, rest: np.ndarray, centroids: np.ndarray,
            lead_c: np.ndarray, rest_c: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centroid of every row (ties: the smallest) and the
    squared distance, both exact."""
    bound = ((lead[:, None] - lead_c) ** 2).sum(2) + (rest[:, None] - rest_c) ** 2
    scale = (lead ** 2).sum(1)[:, None] + rest[:, None] ** 2 + (lead_c ** 2).sum(1) + rest_c ** 2
    bound -= ROUNDING * scale
    rows = np.arange(len(x))
    likely = bound.argmin(1)
    exact = np.full(bound.shape, np.iinfo(np.int64).max)
    exact[rows, likely] = ((x - centroids[likely]) ** 2).sum(1)
    left = bound <= exact[rows, likely][:, None]
    left[rows, likely] = False
    row, centroid = np.nonzero(left)
    exact[row, centroid] = ((x[row] - centroids[centroid]) ** 2).sum(1)
    cluster = exact.argmin(1)
    return cluster, exact[rows, cluster]


def cluster_vectors(vectors: DataFrame, first: DataFrame, rounds: int = 10,
                    dimensions: int = 64) -> tuple[DataFrame, np.ndarray]:
    """Lloyd's algorithm from the centroids in ``first``, in the order of its rows.

    ``vectors`` has ``id`` and ``vector`` (``array<long>``).  Vectors that are null,
    of another length, or hold a null or a component beyond ``LARGEST`` take no
    part; a null id and repeated rows do.  Each round assigns every vector to its
    nearest centroid, then moves every centroid that has vectors to the floor of
    their mean.  Returns ``id``, ``cluster`` and squared ``distance`` after a last
    assignment, and the final centroids.  A table without usable vectors gives no
    rows.  Only sums per centroid reach the driver.
    """
    centroids = stacked(usable(first, dimensions).select("vector").toPandas()["vector"])
    vectors = usable(vectors, dimensions).select("id", F.col("vector").cast("array<int>").alias("vector"))
    if not len(centroids):
        return vectors.sparkSession.createDataFrame([], "id long, cluster int, distance long"), centroids
    mean, axes = principal_axes(vectors, dimensions)

    @F.pandas_udf("lead array<double>, rest double")
    def rotate(vector: pd.Series) -> pd.DataFrame:
        if vector.empty:
            return pd.DataFrame({"lead": [], "rest": []})
        lead, rest = rotated(stacked(vector), mean, axes)
        return pd.DataFrame({"lead": list(lead), "rest": rest})

    table = saved(vectors.withColumn("turned", rotate("vector")).select("id", "vector", "turned.*"), "rotated")

    def assigned(x: np.ndarray, lead: pd.Series, rest: pd.Series, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return nearest(x, np.stack(lead.to_numpy()), rest.to_numpy(), centroids, *rotated(centroids, mean, axes))

    for _ in range(rounds):
        def measure(batch: pd.DataFrame, centroids: np.ndarray = centroids) -> np.ndarray:
            x = stacked(batch["vector"])
            cluster, _ = assigned(x, batch["lead"], batch["rest"], centroids)
            sums = np.zeros((len(centroids), dimensions + 1), np.int64)
            np.add.at(sums, cluster, np.column_stack([np.ones(len(x), np.int64), x]))
            return sums.ravel()

        sums = totals(table, measure, "long").reshape(-1, dimensions + 1)
        held = sums[:, 0] > 0
        moved = centroids.copy()
        moved[held] = sums[held, 1:] // sums[held, :1]
        if (moved == centroids).all():
            break
        centroids = moved

    @F.pandas_udf("cluster int, distance long")
    def assign(vector: pd.Series, lead: pd.Series, rest: pd.Series) -> pd.DataFrame:
        if vector.empty:
            return pd.DataFrame({"cluster": [], "distance": []})
        cluster, distance = assigned(stacked(vector), lead, rest, centroids)
        return pd.DataFrame({"cluster": cluster, "distance": distance})

    return table.withColumn("found", assign("vector", "lead", "rest")).select("id", "found.*"), centroids


def hashed_first(vectors: DataFrame, k: int = 8, seed: int = 3) -> DataFrame:
    """The ``k`` rows whose ids hash lowest, in the order of their hashes."""
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    return vectors.orderBy(order.asc_nulls_last(), "vector").limit(k)


def run_vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Eight clusters of all vectors of 64 components, with their inertia."""
    vectors = usable(read(spark, folder, "embeddings").select(
        F.col("vec_id").alias("id"), scaled(F.col("embedding")).alias("vector")), 64)
    found, centroids = cluster_vectors(vectors, hashed_first(vectors))
    found = saved(found, "clusters")
    spread = dict(found.groupBy("cluster").agg(F.sum("distance")).collect())  # one row per centroid
    about = spark.createDataFrame([(i, spread.get(i), sum(spread.values()), ",".join(map(str, c)))
                                   for i, c in enumerate(centroids.tolist())],
                                  "cluster int, cluster_inertia long, inertia long, components string")
    return (found.join(F.broadcast(about), "cluster")
            .select(F.col("id").alias("vec_id"), "cluster", "distance", "cluster_inertia", "inertia",
                    F.sha2("components", 256).alias("centroid_sha256")))
