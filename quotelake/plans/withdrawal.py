"""A lake of versioned layers, kept up to date from staging, and the
withdrawal of faulty fetches from it."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.operators.aggregate import GOLD_COLUMNS
from quotelake.operators.clean import NEWEST_FIRST
from quotelake.plans import catalog
from quotelake.plans.layers import to_bronze, to_gold, to_silver
from quotelake.plans.versions import DayStore, caught_up
from quotelake.session import new_run_dir
from quotelake.sources.tables import DAY, read_table


@dataclass(frozen=True)
class VersionedLake:
    """The four layers, each a store whose days are replaced atomically.

    ``newest`` are the columns that rank the quotes of a coin and day.
    """

    spark: SparkSession
    root: str
    newest: tuple[str, ...] = NEWEST_FIRST

    def layer(self, name: str) -> DayStore:
        return DayStore(self.spark, f"{self.root}/{name}")

    def catch_up(self, at: datetime | None = None) -> list[str]:
        """Bring bronze, silver and gold in line with staging and publish them.

        Each layer rebuilds just the days that changed in the one before, so this
        also finishes a run that was stopped.  Returns the days gold changed.
        """
        at = at or datetime.now(timezone.utc)
        caught_up(self.layer("bronze"), self.layer("staging"), lambda rows: to_bronze(rows, self.newest, at), at)
        caught_up(self.layer("silver"), self.layer("bronze"), lambda rows: to_silver(rows, at=at), at)
        days = caught_up(self.layer("gold"), self.layer("silver"), lambda rows: to_gold(rows, at=at), at)
        self.layer("silver").publish(catalog.SILVER_TABLE, catalog.SILVER_COLUMNS, f"{self.root}/catalog")
        self.layer("gold").publish(catalog.GOLD_TABLE, catalog.GOLD_COLUMNS, f"{self.root}/catalog")
        return days


def withdraw(lake: VersionedLake, faulty: Column, at: datetime | None = None) -> list[str]:
    """Take the staging rows for which ``faulty`` holds out of every layer.

    Only the days those rows landed on are rewritten.  Quotes they had displaced
    count again, and days left without rows vanish from the layers and the
    published tables.  Withdrawing again changes nothing.  Returns the days that
    lost rows.
    """
    staging = lake.layer("staging")
    rows = staging.read()
    days = [r[0] for r in rows.where(faulty).select(DAY).distinct().collect()]
    if days:
        staging.write(staging.read(days).where(~F.coalesce(faulty, F.lit(False))), days, at=at)
    lake.catch_up(at)
    return days


def fetched_between(start: str, end: str) -> Column:
    """Rows fetched from ``start`` up to, but not including, ``end`` (ISO times with zone)."""
    return (F.col("fetched_at") >= F.lit(start).cast("timestamp")) & (F.col("fetched_at") < F.lit(end).cast("timestamp"))


def run_withdraw_faulty_fetches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build a lake from all staging rows, withdraw what was fetched in June 2025
    and return gold as it is then."""
    lake = VersionedLake(spark, new_run_dir(spark, "withdrawal"))
    lake.layer("staging").write(read_table(spark, base_dir, "staging_quotes"))
    lake.catch_up()
    withdraw(lake, fetched_between("2025-06-01T00:00:00Z", "2025-07-01T00:00:00Z"))
    return lake.layer("gold").read().select(*GOLD_COLUMNS)
