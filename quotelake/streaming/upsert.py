"""Keyed upserts of micro-batches into day-partitioned stores.

Each micro-batch rewrites only the days it touches.  An upsert of the same
batch twice gives the same store, so a batch replayed after a restart (the
``foreachBatch`` sink is at-least-once) is harmless.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from quotelake.plans.flow import merge_into_bronze, scan_store
from quotelake.plans.layers import to_bronze
from quotelake.plans.storage import APPEND, write_layer
from quotelake.session import setting
from quotelake.sources.tables import DAY


def batch_days(batch: DataFrame) -> list[str]:
    """Distinct days of a micro-batch (bounded by the calendar)."""
    return sorted(r[0] for r in batch.select(DAY).distinct().collect() if r[0] is not None)


def replace_by_key(spark: SparkSession, batch: DataFrame, root: str, keys: Sequence[str]) -> None:
    """Replace the store rows whose key appears in ``batch`` by the batch rows.

    The batch carries the full current value of each key (a streaming
    aggregate in update mode), so the newest batch simply wins.
    """
    # Every action on a micro-batch would run its (stateful) plan again, so
    # the batch is computed once and kept for the steps below.
    batch = batch.persist()
    try:
        days = batch_days(batch)
        if not days:
            return
        current = scan_store(spark, root, batch.schema, days)
        merged = batch
        if current is not None:
            kept = current.join(batch.select(*keys), list(keys), "left_anti")
            merged = batch.unionByName(kept.select(*batch.columns))
        # Spark turns adaptive execution off in the session of a stateful stream, and ignores
        # the rebalance by day without it: every state partition would write a file for each day.
        with setting(merged.sparkSession, "spark.sql.adaptive.enabled", "true"):
            write_layer(merged.checkpoint(), root)
    finally:
        batch.unpersist()


def upsert_bronze_batch(spark: SparkSession, batch: DataFrame, root: str) -> None:
    """Fold a micro-batch of staging rows into the bronze store (newest wins)."""
    batch = batch.persist()
    try:
        if scan_store(spark, root) is None:
            write_layer(to_bronze(batch), root)
        else:
            merge_into_bronze(spark, batch, root, incoming_days_only=True)
    finally:
        batch.unpersist()


def upsert_hourly_batch(spark: SparkSession, batch: DataFrame, quotes_root: str, hourly_root: str,
                        summarize: Callable[[DataFrame], DataFrame]) -> None:
    """Add the new quotes of a micro-batch to a store by fetch day, then
    ``summarize`` the days they touch again, however long ago those are.

    ``seq`` identifies a quote: copies within the batch, and those already in
    the store, are left out.
    """
    batch = batch.dropDuplicates([DAY, "seq"]).persist()
    try:
        days = batch_days(batch)
        if not days:
            return
        stored = scan_store(spark, quotes_root, batch.schema, days)
        new = batch if stored is None else batch.join(stored.select(DAY, "seq"), [DAY, "seq"], "left_anti")
        write_layer(new.select(*batch.columns), quotes_root, mode=APPEND)
        write_layer(summarize(scan_store(spark, quotes_root, batch.schema, days)), hourly_root)
    finally:
        batch.unpersist()
