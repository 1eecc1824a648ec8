"""Merging the small files that appends leave in a store."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.plans.versions import NO_DAY, DayStore
from quotelake.sources.tables import DAY

TARGET = 128 * 1024 * 1024


def data_files(store: DayStore) -> DataFrame:
    """The files that hold a store's newest version: ``anomesdia``, ``path`` and ``length``.

    Only the listing is read, not the files.
    """
    folders = [f"{store.root}/{r[0]}" for r in store.state().select(F.explode("parts.folder")).collect()]
    if not folders:
        return store.spark.createDataFrame([], f"{DAY} string, path string, length long")
    files = store.spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").load(folders)
    day = F.regexp_extract("path", f"/{DAY}=([^/]*)/", 1)
    return files.select(F.when(day != NO_DAY, day).alias(DAY), "path", "length")


def file_sizes(store: DayStore) -> DataFrame:
    """Per day: number of ``files``, their ``bytes``, and the ``least`` bytes two of them have together."""
    two = F.slice(F.array_sort(F.collect_list("length")), 1, 2)
    return data_files(store).groupBy(DAY).agg(
        F.count("*").alias("files"), F.sum("length").alias("bytes"),
        F.aggregate(two, F.lit(0).cast("long"), lambda a, b: a + b).alias("least"))


def compact(store: DayStore, target: int = TARGET) -> list[str | None]:
    """Rewrite the days in which two files would together fit ``target`` bytes.

    A day ends in as few files of equal size as the target allows, one if it fits
    as a whole.  The new files are checked against the old rows before the store's
    log turns to them, so a compaction that stops changes nothing; other days keep
    their files.  The old ones stay for readers of earlier versions.  Compacting
    again rewrites nothing.  Returns the rewritten days.
    """
    done: list[str | None] = []
    while True:
        crowded = file_sizes(store).where((F.col("files") > 1) & (F.col("least") <= target)).collect()
        if not crowded:
            return done
        plan, files = [], 0
        for row in crowded:
            count = min(-(-row["bytes"] // target), row["files"] - 1)  # one fewer each time at least
            plan.append((row[DAY], files, count))
            files += count
        days = [row[DAY] for row in crowded]
        rows = store.read(days)
        places = store.spark.createDataFrame(plan, "place_day string, first int, count int")  # one row per day
        rows = rows.join(F.broadcast(places), F.col(DAY).eqNullSafe(F.col("place_day")))
        file = F.col("first") + F.pmod(F.monotonically_increasing_id(), F.col("count")).cast("int")
        rows = rows.repartitionById(files, file).drop("place_day", "first", "count")
        store.write(rows, days, arranged=True, same_rows=True)
        done += [day for day in days if day not in done]


def compaction_report(stores: dict[str, DayStore], target: int = TARGET) -> DataFrame:
    """Compact every layer and report ``files_before``, ``files_after``,
    ``bytes_after`` and ``records`` per ``layer`` and day."""
    out = None
    for layer, store in stores.items():
        before = {r[DAY]: r["files"] for r in file_sizes(store).collect()}
        compact(store, target)
        known = store.spark.createDataFrame(list(before.items()), "day string, files_before long")
        records = store.read().groupBy(F.col(DAY).alias("counted")).agg(F.count("*").alias("records"))
        rows = (file_sizes(store).join(known, F.col(DAY).eqNullSafe(F.col("day")))
                .join(records, F.col(DAY).eqNullSafe(F.col("counted")))
                .select(F.lit(layer).alias("layer"), DAY, "files_before", F.col("files").alias("files_after"),
                        F.col("bytes").alias("bytes_after"), "records"))
        out = rows if out is None else out.unionByName(rows)
    return out
