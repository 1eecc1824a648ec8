"""Near-real-time loading: responses stream in, and every layer follows.

Each micro-batch lands in staging, then bronze, silver and gold rebuild just the
landing days it touched, all from stored rows.  So a correction displaces what it
corrects in every layer, and neither the order of arrival nor the size of the
batches shows in the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.functions.columns import day_key
from quotelake.operators.aggregate import GOLD_COLUMNS
from quotelake.plans.flow import LANDED_SCHEMA
from quotelake.plans.versions import DayStore
from quotelake.plans.withdrawal import VersionedLake
from quotelake.session import new_run_dir
from quotelake.sources.responses import decode, rejected_responses, staging_rows
from quotelake.sources.tables import DAY, read_table
from quotelake.streaming.jobs import drain, table_stream

#: Of the quotes of a coin and day, the last fetched one counts; a streamed one comes
#: before history, which has no response id.
NEWEST = ("fetched_at", "response_id", "pos", "seq")


def live_lake(spark: SparkSession, root: str) -> VersionedLake:
    """A lake that ranks streamed quotes by response, as they have no ``seq``."""
    return VersionedLake(spark, root, NEWEST)


def landed_columns(rows: DataFrame) -> DataFrame:
    """``rows`` with all columns of the staging store, null where they have none."""
    return rows.select(*[F.col(f.name) if f.name in rows.columns else F.lit(None).cast(f.dataType).alias(f.name)
                         for f in LANDED_SCHEMA])


def add_responses(store: DayStore, rows: DataFrame) -> None:
    """Append rows of responses that the store doesn't hold yet."""
    days = [r[0] for r in rows.select(DAY).distinct().collect()]
    stored = store.read(days)
    if "response_id" in stored.columns:
        rows = rows.join(stored.select("response_id").distinct(), "response_id", "left_anti").select(*rows.columns)
    store.write(rows, append=True)


def refresh_stream(responses: DataFrame, lake: VersionedLake, checkpoint: str):
    """Land streamed responses and keep bronze, silver and published gold current.

    Rejected responses go to the layer ``rejected`` with status, reason and body.
    Days are replaced atomically, so readers see a day's old or new rows.  A batch
    that comes again after a restart finds its responses landed and only finishes
    what was left to do.
    """
    def refresh(batch: DataFrame, _: int) -> None:
        batch = decode(batch).persist()
        try:
            add_responses(lake.layer("staging"), landed_columns(staging_rows(batch)))
            days = batch.select("response_id", day_key("fetched_at").alias(DAY))
            add_responses(lake.layer("rejected"), rejected_responses(batch).join(days, "response_id"))
        finally:
            batch.unpersist()
        lake.catch_up()

    return (responses.writeStream.foreachBatch(refresh).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def run_near_real_time_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream the recorded responses into a lake that holds all staging rows, and return its gold."""
    lake = live_lake(spark, new_run_dir(spark, "live"))
    lake.layer("staging").write(landed_columns(read_table(spark, base_dir, "staging_quotes")))
    drain(refresh_stream(table_stream(spark, base_dir, "api_responses"), lake, f"{lake.root}/_checkpoints"))
    lake.catch_up()  # the history alone, if no response came
    return lake.layer("gold").read().select(*GOLD_COLUMNS)
