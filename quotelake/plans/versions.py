"""Day-partitioned stores with atomic changes and a readable past.

A write puts its files into a folder of its own and then enters the days it
changed in the store's log.  The entry is one small file, so a reader finds all
of a change or nothing of it, and a write that stops half way leaves no trace.
Files are never changed afterwards: every version stays readable, and a day that
a write doesn't touch keeps its files.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quotelake.functions.types import readable, storable, widened, with_leaves, with_types
from quotelake.plans import catalog
from quotelake.plans.storage import exists, observed, spread_small_writes
from quotelake.sources.tables import DAY

VERSION = "version"
#: Spark's folder name for rows without a day.
NO_DAY = "__HIVE_DEFAULT_PARTITION__"
#: The version a published table shows, kept among the table's properties.
PUBLISHED = "quotelake.version"
#: One row per version and changed day.  ``parts`` are the folders that hold the
#: day from then on (none: the day is gone), each with the schema of its files;
#: ``source`` is the version of the store it was derived from.
LOG = (f"{VERSION} long, at timestamp, {DAY} string, parts array<struct<folder: string, schema: string>>,"
       " source long")


@dataclass(frozen=True)
class DayStore:
    """A table kept by landing day under ``root``.  One writer at a time."""

    spark: SparkSession
    root: str

    # What the store holds.

    def log(self) -> DataFrame:
        path = f"{self.root}/_log"
        return self.spark.read.schema(LOG).parquet(path) if exists(self.spark, path) else self.spark.createDataFrame([], LOG)

    def latest(self) -> int:
        """The newest version; 0 before the first write."""
        return self.log().agg(F.max(VERSION)).first()[0] or 0

    def version_at(self, time: datetime | str) -> int:
        """The newest version entered by ``time``; 0 if there was none."""
        return self.log().where(F.col("at") <= F.lit(time).cast("timestamp")).agg(F.max(VERSION)).first()[0] or 0

    def state(self, version: int | None = None) -> DataFrame:
        """The log entry that holds for each day as of ``version``, emptied days included."""
        log = self.log() if version is None else self.log().where(F.col(VERSION) <= version)
        newest = F.row_number().over(Window.partitionBy(DAY).orderBy(F.desc(VERSION)))
        return log.withColumn("age", newest).where("age = 1").drop("age")

    def days(self, version: int | None = None) -> list[str | None]:
        """Days with rows, in order."""
        found = self.state(version).where(F.size("parts") > 0).select(DAY).collect()
        return sorted((r[0] for r in found), key=lambda day: day or "")

    def read(self, days: Iterable[str | None] | None = None, version: int | None = None) -> DataFrame:
        """The rows of a version (by default the newest), or of some of its days.

        Only those days' folders are listed and read.  Files written with
        different column types come back in types that hold all their values.
        """
        state = self.state(version)
        if days is not None:
            state = of_days(state, days)
        parts = state.select(F.explode("parts").alias("part")).select("part.*").distinct().collect()
        if not parts:
            known = self.log().select(F.explode("parts.schema").alias("schema")).agg(F.max("schema")).first()[0]
            return self.spark.createDataFrame([], _schema(known) if known else T.StructType([T.StructField(DAY, T.StringType())]))
        return self._united((r.folder, r.schema) for r in parts)

    def history(self) -> DataFrame:
        """The rows every version wrote, with their ``version``."""
        log = self.log().select(F.explode("parts").alias("part")).select("part.*").distinct().collect()
        return self._united(((r.folder, r.schema) for r in log), keep=[VERSION])

    def _united(self, parts: Iterable[tuple[str, str]], keep: Iterable[str] = ()) -> DataFrame:
        by_schema: dict[str, list[str]] = {}
        for folder, schema in parts:
            by_schema.setdefault(schema, []).append(f"{self.root}/{folder}")
        wide = with_leaves(reduce(widened, map(_schema, sorted(by_schema))), readable)
        tables = []
        for text, folders in sorted(by_schema.items()):
            schema = _schema(text)
            typed = T.StructType([*with_leaves(schema, storable).fields, T.StructField(VERSION, T.LongType())])
            rows = self.spark.read.schema(typed).option("basePath", self.root).parquet(*sorted(folders))
            tables.append(rows.select(*with_types(schema, wide), *keep))
        return reduce(DataFrame.unionByName, tables)

    # Changes.

    def write(self, rows: DataFrame, days: Iterable[str | None] | None = None, append: bool = False,
              at: datetime | None = None, source: int | None = None, arranged: bool = False,
              same_rows: bool = False, held: T.StructType | None = None) -> int:
        """Replace the days of ``rows`` (or add to them) and return the new version.

        ``days`` are the days to replace: those that ``rows`` has nothing for
        vanish.  Without any day there is no new version.  ``arranged`` rows are written as they are partitioned; others are
        rebalanced by day.  With ``same_rows`` the new files must hold exactly the
        rows of the old ones, or the change is not entered and an error raised.
        ``held`` is the schema to enter for the rows if some types in theirs only
        stand in for void.
        """
        version = self.latest() + 1
        found = {day: parts for _, day, parts in self._written(rows.withColumn(VERSION, F.lit(version).cast("long")), arranged, held)}
        for day in days or ():
            found.setdefault(day, [])
        if same_rows:
            new = self._united(part for parts in found.values() for part in parts)
            if row_sums(new) != row_sums(self.read(found)):
                raise RuntimeError("the rewritten files don't hold the rows of the old ones")
        if append:
            before = {r[0]: r[1] for r in self.state().select(DAY, "parts").collect()}
            found = {day: before.get(day, []) + parts for day, parts in found.items()}
        if not found:
            return version - 1
        at = at or datetime.now(timezone.utc)
        self._enter((version, at, day, parts, source) for day, parts in found.items())
        return version

    def write_runs(self, rows: DataFrame, time: str) -> int:
        """Enter rows of several runs as one version each, in the order of their
        ``time`` column.  Each run replaces the days it has rows for.  Returns the
        last version."""
        times = sorted(r[0] for r in rows.select(time).distinct().collect() if r[0] is not None)
        first = self.latest() + 1
        if not times:
            return first - 1
        runs = dict(enumerate(times, first))
        number = self.spark.createDataFrame([(t, v) for v, t in runs.items()], f"run_time timestamp, {VERSION} long")
        numbered = rows.join(F.broadcast(number), rows[time] == number["run_time"]).drop("run_time")  # one row per run
        self._enter((version, runs[version], day, parts, None) for version, day, parts in self._written(numbered))
        return first + len(times) - 1

    def _written(self, rows: DataFrame, arranged: bool = False, held: T.StructType | None = None) -> list[tuple[int, str | None, list[tuple[str, str]]]]:
        """Write rows with their version; return the version, day and parts of every day written."""
        folder = f"write={uuid.uuid4().hex}"
        schema = (held or T.StructType([f for f in rows.schema.fields if f.name != VERSION])).json()
        if not arranged:
            rows = rows.hint("rebalance", VERSION, DAY)
        seen = Observation(folder)
        rows = rows.observe(seen, F.collect_set(F.struct(VERSION, DAY)).alias("days"))
        with spread_small_writes(self.spark):
            rows.write.partitionBy(VERSION, DAY).parquet(f"{self.root}/{folder}")
        return [(version, day, [(f"{folder}/{VERSION}={version}/{DAY}={NO_DAY if day is None else day}", schema)])
                for version, day in observed(seen, "days", [])]

    def _enter(self, entries: Iterable[tuple]) -> None:
        self.spark.createDataFrame(list(entries), LOG).coalesce(1).write.mode("append").parquet(f"{self.root}/_log")

    # The published table.

    def publish(self, table: str, columns, database_root: str | None = None) -> None:
        """Let an external table show the newest version.

        Each day of the table points at the day's folder, so a query sees a day
        as it was or as it is.  Days in several parts are packed first.
        """
        split = [r[0] for r in self.state().where(F.size("parts") > 1).select(DAY).collect()]
        if split:
            self.write(self.read(split), split)
        created = catalog.publish_table(self.spark, table, self.root, columns, database_root)
        shown = {} if created else {r["key"]: r["value"] for r in self.spark.sql(f"SHOW TBLPROPERTIES {table}").collect()}
        changed = self.state().where((F.col(VERSION) > int(shown.get(PUBLISHED, 0))) & F.col(DAY).isNotNull()).select(
            VERSION, DAY, F.try_element_at("parts", F.lit(1))["folder"].alias("folder")).collect()
        if changed:
            catalog.point_partitions(self.spark, table, {r[DAY]: r.folder and f"{self.root}/{r.folder}" for r in changed})
            newest = max(r[VERSION] for r in changed)
            self.spark.sql(f"ALTER TABLE {table} SET TBLPROPERTIES ('{PUBLISHED}' = '{newest}')")


def _schema(text: str) -> T.StructType:
    return T.StructType.fromJson(json.loads(text))


def row_sums(rows: DataFrame) -> set[tuple]:
    """Number and checksum of each day's rows, whatever their order."""
    digest = F.sum(F.xxhash64(*sorted(rows.columns)).cast("decimal(38,0)"))
    return {tuple(r) for r in rows.groupBy(DAY).agg(F.count("*"), digest).collect()}


def of_days(rows: DataFrame, days: Iterable[str | None]) -> DataFrame:
    """The rows of some days, null among them."""
    wanted = rows.sparkSession.createDataFrame([(d,) for d in dict.fromkeys(days)], "day string")
    return rows.join(F.broadcast(wanted), F.col(DAY).eqNullSafe(F.col("day")), "left_semi")


def changes(store: DayStore, keys: list[str], values: list[str]) -> DataFrame:
    """What every version of a store changed: rows inserted, updated and deleted.

    ``keys`` name a row within a day.  Returns ``run_at``, ``change``, the keys, the
    day and ``values`` as they are from then on, null for a delete.  A version
    that repeats a row changes nothing, and NaN equals NaN.  Applied in order to an
    empty table, the changes give the newest version.  Each key's versions meet in
    one window; days are compared by their log entries alone.
    """
    of_day = Window.partitionBy(DAY).orderBy(VERSION)
    steps = store.log().select(F.col(VERSION).alias("of"), F.col(DAY).alias("day"), F.col("at").alias("run_at"), F.lag(VERSION).over(of_day).alias("before"),
                               F.lead(VERSION).over(of_day).alias("after"), F.lead("at").over(of_day).alias("after_at"))
    same_day = (F.col(VERSION) == F.col("of")) & F.col(DAY).eqNullSafe(F.col("day"))
    rows = store.history().join(F.broadcast(steps), same_day)  # one row per version and day
    of_key = Window.partitionBy(*keys, DAY).orderBy(VERSION)
    new, old = F.struct(*values), F.lag(F.struct(*values)).over(of_key)
    followed = F.lead(VERSION).over(of_key)
    known = F.lag(VERSION).over(of_key).eqNullSafe(F.col("before")) & F.col("before").isNotNull()
    change = F.when(~known, "insert").when(~old.eqNullSafe(new), "update")
    gone = F.col("after").isNotNull() & ~followed.eqNullSafe(F.col("after"))
    nothing = F.lit(None).cast(rows.select(new.alias("v")).schema["v"].dataType)
    events = F.array(F.struct(F.col("run_at"), change.alias("change"), new.alias("now")),
                     F.struct(F.col("after_at").alias("run_at"), F.when(gone, "delete").alias("change"), nothing.alias("now")))
    found = (rows.select(*keys, DAY, events.alias("events"))
             .select(*keys, DAY, F.explode("events").alias("e")).where("e.change IS NOT NULL"))
    return found.select("e.run_at", "e.change", *keys, DAY, *[F.col("e.now")[v].alias(v) for v in values])


def stale_days(store: DayStore, source: DayStore) -> list[str | None]:
    """Days that changed in ``source`` after ``store`` was derived from it."""
    built = store.state().select(F.col(DAY).alias("day"), F.col("source").alias("built_from"))
    changed = source.state().join(built, F.col(DAY).eqNullSafe(F.col("day")), "left").where(
        F.col("built_from").isNull() | (F.col(VERSION) > F.col("built_from")))
    return [r[0] for r in changed.select(DAY).collect()]


def caught_up(store: DayStore, source: DayStore, transform, at: datetime | None = None) -> list[str | None]:
    """Rebuild the days of ``store`` that changed in ``source``; return them.

    ``transform`` must work day by day.  What was rebuilt is in the log, so a
    stopped run goes on where it was and repeats nothing.
    """
    version = source.latest()
    days = stale_days(store, source)
    if days:
        store.write(transform(source.read(days, version)), days, at=at, source=version)
    return days
