"""Helpers the corpus operations share: saved tables, joins that survive hot
keys, and connected components."""

from __future__ import annotations

from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.session import new_run_dir

#: Folders that ``saved`` made for the tables it returned.
_FOLDERS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet in the shared folder and read it back.

    This cuts lineage and keeps costly columns from being computed twice; the
    files outlive any executor.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    step = df.sparkSession.read.schema(df.schema).parquet(path)
    _FOLDERS[step] = path
    return step


def discard(step: DataFrame) -> None:
    """Delete the files of a ``saved`` table that nothing reads any more."""
    spark = step.sparkSession
    path = spark._jvm.org.apache.hadoop.fs.Path(_FOLDERS.pop(step))
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def dealt(df: DataFrame) -> DataFrame:
    """Deal an aggregated table out evenly before it is joined.

    A join reuses the partitioning an aggregate leaves behind, and adaptive
    execution then cannot split a hot key on the other side.  Rows dealt anew
    make the join shuffle both sides itself, so hot keys are split.
    """
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(parts)


def connected(edges: DataFrame) -> DataFrame:
    """Connected components of an undirected graph.

    ``edges`` has two long columns ``a`` and ``b``.  Returns one row per node
    that is not the smallest of its component: ``node`` and ``component``, the
    smallest node it can reach.  Rows with a null end and loops add nothing.

    Alternates two steps until nothing changes: every node hands its smallest
    neighbour to its larger neighbours, then to its smaller ones.  Trees flatten
    into stars in a few rounds whatever their depth.  Only minima and joins are
    used, so a component may hold any share of the nodes.
    """
    stars = saved(edges.where("a != b").select(F.greatest("a", "b").alias("u"),
                                               F.least("a", "b").alias("v")).distinct(), "edges")
    before = None
    while True:
        state = stars.agg(F.count("*"), F.expr("bit_xor(xxhash64(u, v))")).first()
        if state == before or not state[0]:
            return stars.select(F.col("u").alias("node"), F.col("v").alias("component"))
        before = state
        both = stars.select(F.col("u").alias("x"), F.col("v").alias("y")).union(
            stars.select(F.col("v").alias("x"), F.col("u").alias("y")))
        low = both.groupBy("x").agg(F.min("y").alias("low")).select("x", F.least("x", "low").alias("low"))
        large = (both.where("y > x").join(dealt(low), "x")
                 .select(F.col("y").alias("u"), F.col("low").alias("v")).distinct())
        low = large.groupBy("u").agg(F.min("v").alias("low"))
        small = large.join(dealt(low), "u")
        stars = saved(small.select("u", F.col("low").alias("v"))
                      .union(small.where("v != low").select(F.col("v").alias("u"), F.col("low").alias("v")))
                      .distinct(), "edges")


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``name`` of a folder of Parquet tables."""
    return spark.read.parquet(f"{folder}/{name}.parquet")
