"""Repairs of layer history left by legacy append-only runs.

Each repair is a deterministic reduction, so applying it twice changes
nothing, and each job rewrites only the days it repaired.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.operators.aggregate import GOLD_COLUMNS
from quotelake.operators.clean import latest_per_key
from quotelake.plans.layers import ordered
from quotelake.plans.versions import DayStore, of_days
from quotelake.session import new_run_dir
from quotelake.sources.tables import DAY, read_table

BRONZE_HISTORY_COLUMNS = ["seq", "fetched_at", DAY, "id", "symbol", "name", "current_price",
                          "market_cap", "market_cap_rank", "total_volume",
                          "price_change_percentage_24h", "last_updated", "data_processamento"]
SILVER_HISTORY_COLUMNS = ["seq", "fetched_at", DAY, "id", "symbol", "name", "current_price",
                          "market_cap", "total_volume", "price_change_percentage_24h",
                          "data_processamento", "last_updated"]


def repair_bronze_history(bronze: DataFrame) -> DataFrame:
    """One row per raw id and day: the latest run's row, then the newest quote.

    A NULL day is a group of its own.
    """
    return latest_per_key(bronze, ["id", DAY], ["data_processamento", "fetched_at", "seq"])


def repair_silver_history(silver: DataFrame) -> DataFrame:
    """One row per source quote (``seq``): the copy with the latest run stamps."""
    return latest_per_key(silver, ["seq"], ["last_updated", "data_processamento"])


def repair_gold_history(gold: DataFrame) -> DataFrame:
    """One row per gold key: statistics of the latest run, the true count of
    the first run (later runs re-counted appended silver copies), and the
    number of copies.  A single partial-then-final aggregate per key."""
    latest = F.max_by(F.struct("avg_price_usd", "min_price_usd", "max_price_usd", "last_updated"),
                      F.col("last_updated"))
    out = gold.groupBy("id", "name", "symbol", DAY).agg(
        latest.alias("_latest"),
        F.min_by("records_count", F.col("last_updated")).alias("records_count"),
        F.count(F.lit(1)).alias("copies"))
    return out.select("id", "name", "symbol", DAY, "_latest.avg_price_usd",
                      "_latest.min_price_usd", "_latest.max_price_usd", "records_count",
                      "_latest.last_updated", "copies")


def repair_days(store: DayStore, repair: Callable[[DataFrame], DataFrame]) -> list[str | None]:
    """Replace the days of a store that lose rows in ``repair``; return them.

    A repair only takes rows away, so days with as many as before keep their files.
    """
    repaired = repair(store.read())
    before, after = ({r[0]: r[1] for r in rows.groupBy(DAY).count().collect()} for rows in (store.read(), repaired))
    days = [day for day, rows in before.items() if after.get(day) != rows]
    if days:
        store.write(of_days(repaired, days), days)
    return days


def repaired_history(spark: SparkSession, base_dir: str, table: str, repair: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Lay a layer's history out by day, repair it there and return it."""
    store = DayStore(spark, f"{new_run_dir(spark, 'repair')}/{table}")
    store.write(read_table(spark, base_dir, table))
    repair_days(store, repair)
    return store.read()


def run_repair_bronze_history(spark: SparkSession, base_dir: str) -> DataFrame:
    return ordered(repaired_history(spark, base_dir, "bronze_quotes", repair_bronze_history), BRONZE_HISTORY_COLUMNS)


def run_repair_silver_history(spark: SparkSession, base_dir: str) -> DataFrame:
    return ordered(repaired_history(spark, base_dir, "silver_quotes", repair_silver_history), SILVER_HISTORY_COLUMNS)


def run_repair_gold_history(spark: SparkSession, base_dir: str) -> DataFrame:
    return ordered(repair_gold_history(read_table(spark, base_dir, "gold_history")),
                   GOLD_COLUMNS + ["copies"])
