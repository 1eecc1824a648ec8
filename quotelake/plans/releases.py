"""Published gold run by run: as it stood after a run, and what each run changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quotelake.operators.aggregate import GOLD_COLUMNS
from quotelake.plans import catalog
from quotelake.plans.versions import DayStore, changes
from quotelake.session import new_run_dir
from quotelake.sources.tables import read_table

GOLD_NAME = ["id", "name", "symbol"]
GOLD_VALUES = ["avg_price_usd", "min_price_usd", "max_price_usd", "records_count"]


def published_runs(spark: SparkSession, base_dir: str) -> DayStore:
    """A gold store with one version per run of the gold history, published."""
    root = new_run_dir(spark, "releases")
    gold = DayStore(spark, f"{root}/gold")
    gold.write_runs(read_table(spark, base_dir, "gold_history"), "last_updated")
    gold.publish(catalog.GOLD_TABLE, catalog.GOLD_COLUMNS, f"{root}/catalog")
    return gold


def run_gold_as_of_run(spark: SparkSession, base_dir: str, time: str = "2025-06-30T00:00:00Z") -> DataFrame:
    """Gold right after the last run up to ``time``."""
    gold = published_runs(spark, base_dir)
    return gold.read(version=gold.version_at(time)).select(*GOLD_COLUMNS)


def run_gold_change_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows of gold that each run inserted, updated or deleted."""
    return changes(published_runs(spark, base_dir), GOLD_NAME, GOLD_VALUES)
