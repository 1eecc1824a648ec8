"""Writing day-partitioned layer stores."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

DAY = "anomesdia"
REPLACE_DAYS = "replace_days"
APPEND = "append"


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists in whatever store ``path`` names."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()).exists(place)


@contextmanager
def spread_small_writes(spark: SparkSession) -> Iterator[None]:
    """Within the block, rebalanced writes use every core even when they are small.

    A store has a file for each day, and a task's time goes by its files.  Adaptive
    execution looks at bytes alone and would leave a year of small days to one task.
    """
    key = "spark.sql.adaptive.coalescePartitions.minPartitionSize"
    before = spark.conf.get(key)
    spark.conf.set(key, "4k")
    try:
        yield
    finally:
        spark.conf.set(key, before)


def observe_rows(df: DataFrame, name: str) -> tuple[DataFrame, Observation]:
    """Attach a row counter that fills in during the next action on ``df``.

    The count rides along with the write instead of costing its own pass.
    """
    obs = Observation(name)
    return df.observe(obs, F.count(F.lit(1)).alias("rows")), obs


def observed(obs: Observation, key: str, default):
    """A metric of an observation, or ``default`` when the action saw no rows
    (Spark then reports no metrics at all)."""
    try:
        return obs.get.get(key, default)
    except Exception:
        return default


def write_layer(df: DataFrame, root: str, mode: str = REPLACE_DAYS,
                rebalance: bool = True) -> None:
    """Write ``df`` under ``root`` partitioned by day.

    ``replace_days`` overwrites exactly the days present in ``df`` (dynamic
    partition overwrite) and leaves every other day alone, so a rerun of the
    same input leaves the layer as it was.  ``append`` adds files next to the
    existing ones: the legacy behaviour, in which every run duplicates the
    days it touches.  ``rebalance`` lets adaptive execution size the write
    tasks per day, which keeps file counts down and splits a hot day.
    """
    if mode not in (REPLACE_DAYS, APPEND):
        raise ValueError(f"unknown write mode {mode!r}")
    if rebalance:
        df = df.hint("rebalance", DAY)
    writer = df.write.partitionBy(DAY)
    if mode == REPLACE_DAYS:
        writer = writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    else:
        writer = writer.mode("append")
    with spread_small_writes(df.sparkSession):
        writer.parquet(root)


def land_snapshot(rows: DataFrame, root: str) -> None:
    """Append landed rows to the staging store; staging never replaces."""
    write_layer(rows, root, mode=APPEND)
