"""Bronze, silver and gold: the layer transforms and the jobs that refresh them.

The transforms are pure ``DataFrame -> DataFrame`` functions and compose into
one lazy plan; the ``*_refresh`` jobs read a layer, write the next one
partitioned by day (replacing the days they write) and publish it.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quotelake.functions.columns import CORE_FIELDS
from quotelake.operators.aggregate import GOLD_COLUMNS, daily_price_stats
from quotelake.operators.clean import (
    NEWEST_FIRST,
    dedupe_by_key,
    normalize_quotes,
    require_columns,
    stamp_time,
)
from quotelake.plans import catalog
from quotelake.plans.storage import REPLACE_DAYS, observe_rows, observed, write_layer
from quotelake.session import new_run_dir
from quotelake.sources.tables import DAY, read_table, scan_layer

BRONZE_KEYS = ("id", DAY)
log = logging.getLogger("quotelake")

# Column order of the layer files as the jobs return them.
BRONZE_COLUMNS = ["seq", "fetched_at", DAY, "id", "symbol", "name", "current_price",
                  "market_cap", "market_cap_rank", "total_volume",
                  "price_change_percentage_24h", "last_updated", "sparkline",
                  "data_processamento"]
SILVER_COLUMNS = ["seq", "fetched_at", DAY, "id", "symbol", "name", "current_price",
                  "market_cap", "market_cap_rank", "total_volume",
                  "price_change_percentage_24h", "data_processamento", "last_updated"]


def to_bronze(staging: DataFrame, order_by=NEWEST_FIRST, at=None) -> DataFrame:
    """Validate, then keep one row per raw id and landing day, then stamp.

    Filtering first means an invalid newer row never displaces a valid one.
    Raw ids are compared exactly, so case and padding variants both survive.
    """
    valid = require_columns(staging, CORE_FIELDS)
    return stamp_time(dedupe_by_key(valid, BRONZE_KEYS, order_by), "data_processamento", at)


def to_silver(bronze: DataFrame, scale: int = 4, at=None) -> DataFrame:
    """Drop rows missing a core field or the day, normalize, stamp ``last_updated``.

    No dedupe and no shuffle: one projection over one filter.  ``last_updated``
    becomes the run time and replaces any payload field of that name.
    """
    valid = require_columns(bronze, CORE_FIELDS + (DAY,))
    return stamp_time(normalize_quotes(valid, scale), "last_updated", at)


def to_gold(silver: DataFrame, at=None) -> DataFrame:
    """Daily price statistics per exact (id, name, symbol, day)."""
    return daily_price_stats(silver, at=at).select(GOLD_COLUMNS)


def ordered(df: DataFrame, columns: list[str]) -> DataFrame:
    """``columns`` first (those present), then any other column unchanged."""
    head = [c for c in columns if c in df.columns]
    return df.select(*head, *[c for c in df.columns if c not in head])


@dataclass
class LayerWrite:
    """What a refresh wrote: where, how many rows it read, which days."""

    root: str
    rows_read: int
    days: list[str]


def refresh_layer(source: DataFrame, transform, root: str, mode: str = REPLACE_DAYS,
                  name: str = "layer", rebalance: bool = True) -> LayerWrite:
    """Run ``transform`` over ``source`` and write the result under ``root``.

    The rows read and the days written are observed during the write itself,
    so neither costs another pass; only the distinct days (bounded by the
    calendar) reach the driver.  Without ``rebalance`` the rows are written where
    they are, for a source that holds each day in few partitions.
    """
    counted, read_obs = observe_rows(source, f"{name}_read")
    out = transform(counted)
    days_obs = Observation(f"{name}_days")
    out = out.observe(days_obs, F.collect_set(DAY).alias("days"))
    write_layer(out, root, mode, rebalance)
    rows = observed(read_obs, "rows", 0)
    days = sorted(d for d in (observed(days_obs, "days", None) or []) if d is not None)
    log.info("%s: read %d rows, wrote %d days under %s", name, rows, len(days), root)
    return LayerWrite(root, rows, days)


def publish_layer(spark: SparkSession, table: str, root: str, columns,
                  database_root: str | None = None, days: list[str] | None = None) -> list[str]:
    """Define the external table over ``root`` and register its days.

    ``days`` are the days just written.  Without them, or when the table is new
    to this catalog, the store's other days are registered too, and only those are read.
    """
    created = catalog.publish_table(spark, table, root, columns, database_root)
    partitions = [(d, f"{root.rstrip('/')}/{DAY}={d}") for d in days or []]
    if days is None or created:
        others = scan_layer(spark, root, T.StructType()).where(~F.col(DAY).isin(days or []))
        partitions += [tuple(r) for r in catalog.layer_partitions(others, root).collect()]
    return catalog.register_partitions(spark, table, partitions)


def run_bronze_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build bronze from the landed staging rows and return the bronze files."""
    run = new_run_dir(spark, "bronze")
    staging = read_table(spark, base_dir, "staging_quotes")
    refresh_layer(staging, to_bronze, f"{run}/bronze", name="bronze")
    return ordered(scan_layer(spark, f"{run}/bronze"), BRONZE_COLUMNS)


def run_silver_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """Normalize bronze into silver, publish ``silver.coins``, return the files."""
    run = new_run_dir(spark, "silver")
    bronze = read_table(spark, base_dir, "bronze_quotes")
    written = refresh_layer(bronze, to_silver, f"{run}/silver", name="silver")
    publish_layer(spark, catalog.SILVER_TABLE, f"{run}/silver", catalog.SILVER_COLUMNS,
                  database_root=f"{run}/catalog", days=written.days)
    return ordered(scan_layer(spark, f"{run}/silver"), SILVER_COLUMNS)


def run_gold_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """Compute gold from the silver files and publish ``gold.coin_aggregates``."""
    run = new_run_dir(spark, "gold")
    silver = read_table(spark, base_dir, "silver_quotes")
    written = refresh_layer(silver, to_gold, f"{run}/gold", name="gold")
    publish_layer(spark, catalog.GOLD_TABLE, f"{run}/gold", catalog.GOLD_COLUMNS,
                  database_root=f"{run}/catalog", days=written.days)
    return ordered(scan_layer(spark, f"{run}/gold"), GOLD_COLUMNS)


def daily_price_summary(staging: DataFrame, at=None) -> DataFrame:
    """Staging to gold as one lazy plan: average, lowest and highest price of
    each coin on each landing day."""
    return to_gold(to_silver(to_bronze(staging, at=at), at=at), at=at)


def run_daily_price_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return daily_price_summary(read_table(spark, base_dir, "staging_quotes"))
