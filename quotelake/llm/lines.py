"""Removal of lines that many documents share.

Lines are counted in an index of sorted runs on levels, as a log-structured
merge tree keeps its keys.  Each batch of documents is merged with the runs:
lines the index already knows as common drop out, and the others are added as a
run of their own.  When a level is full, its runs are compacted into one run of
the next.  Runs are bucketed and sorted by line hash, so a merge reads them in
order and never shuffles them again.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.llm.common import read, saved
from quotelake.session import new_run_dir

#: The two halves of a line's 128-bit hash.
HASH = ["high", "low"]
#: Runs that a level holds before they are compacted.
FULL = 4


class LineRuns:
    """Document counts of lines, in sorted runs.  A level is one table, bucketed
    by line hash, to which runs are appended.  Counts of one line may be spread
    over runs until those are compacted."""

    def __init__(self, spark: SparkSession, least: int) -> None:
        self.spark, self.least = spark, least
        self.buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.levels: list[list[str]] = []  # the table's name, once for each run

    def add(self, counts: DataFrame) -> None:
        """Merge one batch: ``high``, ``low`` and ``documents``, one row per line."""
        for table in (level[0] for level in self.levels if level):
            known = self.spark.table(table).where(F.col("documents") >= self.least).hint("merge")
            counts = counts.join(known, HASH, "left_anti")
        self._append(counts, 0)
        for level in range(len(self.levels)):
            if len(self.levels[level]) == FULL:
                self._compact(level)

    def common(self) -> DataFrame:
        """Hashes of the lines that at least ``least`` documents hold."""
        for level in range(len(self.levels) - 1):
            if self.levels[level]:
                self._compact(level)
        return self._summed(len(self.levels) - 1).where(F.col("documents") >= self.least).select(*HASH)

    def _summed(self, level: int) -> DataFrame:
        return self.spark.table(self.levels[level][0]).groupBy(*HASH).agg(F.sum("documents").alias("documents"))

    def _compact(self, level: int) -> None:
        """Merge the runs of a level into one run of the next."""
        self._append(self._summed(level), level + 1)
        self.levels[level] = []

    def _append(self, counts: DataFrame, level: int) -> None:
        if level == len(self.levels):
            self.levels.append([])
        writer = (counts.repartition(self.buckets, *HASH).write.mode("append")
                  .bucketBy(self.buckets, *HASH).sortBy(*HASH))
        if not self.levels[level]:
            writer = writer.option("path", new_run_dir(self.spark, "line-runs"))
        name = self.levels[level][0] if self.levels[level] else f"line_runs_{uuid.uuid4().hex}"
        writer.saveAsTable(name)
        self.levels[level].append(name)


def line_places(text: str | None) -> dict[bytes, list[int]]:
    """Where each line of a text occurs, by the hash of its key.  A key is the
    line without white space at its ends, A to Z in lower case; lines without a
    key are left out."""
    places: dict[bytes, list[int]] = {}
    for at, line in enumerate((text or "").encode().split(b"\n")):
        if key := line.strip().lower():
            places.setdefault(xxhash.xxh3_128_digest(key), []).append(at)
    return places


def hashed_lines(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row per document and distinct line, with the line's positions."""
    for batch in batches:
        for start in range(0, len(batch), 256):
            part = batch.iloc[start:start + 256]
            found = [line_places(text) for text in part["text"]]
            keys = np.frombuffer(b"".join(k for places in found for k in places), ">i8").reshape(-1, 2)
            owner = np.repeat(np.arange(len(part)), [len(places) for places in found])
            yield pd.DataFrame({"document": part["document"].to_numpy()[owner], "version": part["version"].to_numpy()[owner],
                                "high": keys[:, 0].astype(np.int64), "low": keys[:, 1].astype(np.int64),
                                "places": [at for places in found for at in places.values()]})


def without_lines(text: pd.Series, dropped: pd.Series) -> pd.Series:
    """Texts less the lines at the given positions."""
    def kept(text: str | None, places: np.ndarray | None) -> str | None:
        if places is None or text is None:
            return text
        gone = set(places.tolist())
        return "\n".join(line for at, line in enumerate(text.split("\n")) if at not in gone)
    return pd.Series([kept(t, d) for t, d in zip(text, dropped)], dtype=object)


def without_common_lines(documents: DataFrame, least: int = 10, batches: int = 6) -> DataFrame:
    """Drop every line whose key at least ``least`` documents hold.

    ``documents`` has ``doc_id`` and ``text``; other columns don't matter.  The
    documents enter the index in ``batches`` by the hash of their id.  Rows that
    share an id count as documents of their own; null and empty texts have one
    empty line, which stays, as do all lines of white space.  Returns ``doc_id``,
    ``text`` without the lines (null if it was null), ``n_lines`` and ``n_dropped``.
    """
    spark = documents.sparkSession
    documents = documents.select("doc_id", "text", F.xxhash64("doc_id").alias("document"), F.xxhash64("text").alias("version"))
    schema = "document long, version long, high long, low long, places array<int>"
    lines = (documents.select("document", "version", "text").mapInPandas(hashed_lines, schema)
             .withColumn("batch", F.pmod("document", F.lit(batches)).cast("int")))
    lines = saved(lines, "lines")
    index = LineRuns(spark, least)
    for batch in range(batches):
        index.add(lines.where(F.col("batch") == batch).groupBy(*HASH).agg(F.count("*").alias("documents")))
    common = saved(index.common(), "common-lines")
    dropped = (lines.drop("batch").join(common, HASH).groupBy("document", "version")
               .agg(F.array_distinct(F.flatten(F.collect_list("places"))).alias("places")))
    dropped = saved(dropped, "dropped-lines")
    shorter = F.pandas_udf(without_lines, "string")(F.when(F.col("places").isNotNull(), F.col("text")), "places")
    return documents.join(dropped, ["document", "version"], "left").select(
        "doc_id", F.when(F.col("places").isNull(), F.col("text")).otherwise(shorter).alias("text"),
        F.size(F.split(F.coalesce("text", F.lit("")), "\n")).cast("long").alias("n_lines"),
        F.coalesce(F.size("places"), F.lit(0)).cast("long").alias("n_dropped"))


def run_distinct_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the lines that ten or more of them hold."""
    found = without_common_lines(read(spark, folder, "documents"))
    return found.select("doc_id", "n_lines", "n_dropped",
                        F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))
