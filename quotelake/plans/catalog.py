"""Publishing layer stores as external, day-partitioned Spark SQL tables."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

DAY = "anomesdia"

# Declared columns of the two published tables.
SILVER_TABLE = "silver.coins"
SILVER_COLUMNS = [("id", "STRING"), ("name", "STRING"), ("symbol", "STRING"),
                  ("current_price", "DOUBLE"), ("last_updated", "TIMESTAMP")]
GOLD_TABLE = "gold.coin_aggregates"
GOLD_COLUMNS = [("id", "STRING"), ("name", "STRING"), ("symbol", "STRING"),
                ("avg_price_usd", "DOUBLE"), ("min_price_usd", "DOUBLE"),
                ("max_price_usd", "DOUBLE"), ("records_count", "BIGINT"),
                ("last_updated", "TIMESTAMP")]
# Partitions registered per ALTER TABLE statement.
REGISTER_BATCH = 100


def _quote(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _describe(spark: SparkSession, name: str) -> dict[str, str]:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()
    return {r.col_name.strip(): (r.data_type or "").strip() for r in rows}


def _same_definition(spark: SparkSession, name: str, root: str,
                     columns: Sequence[tuple[str, str]]) -> bool:
    info = _describe(spark, name)
    if info.get("Type", "").upper() != "EXTERNAL":
        raise RuntimeError(f"{name} is not an external table; refusing to redefine it")
    declared = [(f.name, f.dataType.simpleString().upper()) for f in spark.table(name).schema]
    wanted = [(c, t.upper()) for c, t in columns] + [(DAY, "STRING")]
    location = info.get("Location", "").rstrip("/")
    return declared == wanted and location.endswith(root.rstrip("/").split(":", 1)[-1])


def publish_table(spark: SparkSession, name: str, root: str,
                  columns: Sequence[tuple[str, str]],
                  database_root: str | None = None) -> bool:
    """Create the database if absent and define ``name`` as an external
    Parquet table over ``root``, partitioned by the day key (STRING).
    Returns whether the table was created, and so has no days yet.

    An existing definition that differs is replaced: the table is confirmed
    external, dropped (which keeps its files) and created again.  Days are
    registered separately, after the data is written.
    """
    database = name.split(".")[0]
    location = f" LOCATION {_quote(f'{database_root}/{database}.db')}" if database_root else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}{location}")
    if spark.catalog.tableExists(name):
        if _same_definition(spark, name, root, columns):
            return False
        spark.sql(f"DROP TABLE {name}")
    cols = ", ".join(f"{c} {t}" for c, t in columns)
    spark.sql(f"CREATE TABLE {name} ({cols}, {DAY} STRING) USING parquet "
              f"PARTITIONED BY ({DAY}) LOCATION {_quote(root)}")
    return True


def register_partitions(spark: SparkSession, table: str,
                        partitions: DataFrame | Iterable[tuple[str, str]]) -> list[str]:
    """Register ``(anomesdia, location)`` pairs as partitions of ``table``.

    Only the distinct days reach the driver (a few hundred per year of data).
    A day that is already registered is no error; any other failure surfaces.
    Returns the days registered.
    """
    if isinstance(partitions, DataFrame):
        pairs = [(str(r[0]), r[1]) for r in
                 partitions.select(DAY, "location").distinct().orderBy(DAY).collect()]
    else:
        pairs = sorted(set(partitions))
    for start in range(0, len(pairs), REGISTER_BATCH):
        batch = pairs[start:start + REGISTER_BATCH]
        specs = " ".join(f"PARTITION ({DAY} = {_quote(d)}) LOCATION {_quote(loc)}"
                         for d, loc in batch)
        spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {specs}")
    spark.catalog.refreshTable(table)
    return [d for d, _ in pairs]


def point_partitions(spark: SparkSession, table: str, folders: dict[str, str | None]) -> None:
    """Let each day of ``table`` show the rows of its folder; days without one go.

    A day's location changes in one catalog call, so queries see its old or its
    new rows.
    """
    known = set(registered_days(spark, table))
    for day, folder in sorted(folders.items()):
        if day in known and folder is None:
            spark.sql(f"ALTER TABLE {table} DROP IF EXISTS PARTITION ({DAY} = {_quote(day)})")
        elif day in known:
            spark.sql(f"ALTER TABLE {table} PARTITION ({DAY} = {_quote(day)}) SET LOCATION {_quote(folder)}")
    register_partitions(spark, table, [(d, f) for d, f in folders.items() if f is not None and d not in known])


def layer_partitions(df: DataFrame, root: str) -> DataFrame:
    """``(anomesdia, location)`` of every day present in a written layer
    (``df`` read with the day typed STRING, as ``scan_layer`` does)."""
    return (df.select(DAY).where(F.col(DAY).isNotNull()).distinct()
              .withColumn("location", F.concat(F.lit(root.rstrip("/") + f"/{DAY}="), F.col(DAY))))


def read_published(spark: SparkSession, name: str,
                   days: Iterable[str] | None = None) -> DataFrame:
    """The declared columns of a published table over its registered days."""
    df = spark.table(name)
    if days is not None:
        df = df.where(F.col(DAY).isin(sorted(set(days))))
    return df


def registered_days(spark: SparkSession, name: str) -> list[str]:
    """Days currently registered for ``name`` (empty if the table is absent)."""
    try:
        rows = spark.sql(f"SHOW PARTITIONS {name}").collect()
    except AnalysisException:
        return []
    return sorted(r[0].split("=", 1)[1] for r in rows)
