"""Streaming jobs over a landing folder of Parquet files.

All of them run with a checkpoint in the shared folder, so a restarted
query resumes where it stopped: every ``foreachBatch`` step is idempotent
per batch.
``trigger(availableNow=True)`` drains what has arrived and stops, which is
how a scheduled job (or a test) runs them; a long-running deployment uses a
processing-time trigger instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quotelake.functions.columns import coin_id, day_key
from quotelake.operators.aggregate import GOLD_KEYS
from quotelake.plans.flow import MERGED_BRONZE_COLUMNS, Lake, ingest, landed_rows, new_lake, recorded_seq_high
from quotelake.session import new_run_dir
from quotelake.sources.tables import DAY, scan_layer
from quotelake.streaming.upsert import replace_by_key, upsert_bronze_batch, upsert_hourly_batch

HOURLY_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("window_start", T.TimestampType()),
    T.StructField("quotes", T.LongType()),
    T.StructField("avg_price", T.DoubleType()),
    T.StructField("min_price", T.DoubleType()),
    T.StructField("max_price", T.DoubleType()),
    T.StructField(DAY, T.StringType()),
])


def table_stream(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Stream the files of table ``name`` under ``base_dir`` (schema from the files)."""
    path = f"{base_dir.rstrip('/')}/{name}[.]parquet"
    return spark.readStream.schema(spark.read.parquet(path).schema).parquet(path)


def drain(query) -> None:
    """Wait until a query has taken in what has arrived; raise if it failed."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def ingest_stream(responses: DataFrame, lake: Lake, checkpoint: str):
    """Land streamed responses in the lake's staging store, as the weekly run
    does: both see each other's rows, share one order of seq values, and skip
    responses that have landed, so a batch replayed after a restart adds none."""
    spark = responses.sparkSession

    def land(batch: DataFrame, number: int) -> None:
        ingest(spark, lake, batch, run_id=f"stream-{number}", require_accepted=False,
               seq_floor=recorded_seq_high(spark, lake))

    return (responses.writeStream
            .foreachBatch(land)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def bronze_upsert_stream(staging: DataFrame, bronze_root: str, checkpoint: str):
    """Keep bronze current from streamed staging rows; late rows are kept."""
    spark = staging.sparkSession
    return (staging.writeStream
            .foreachBatch(lambda batch, _: upsert_bronze_batch(spark, batch, bronze_root))
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def hourly_quotes(staging: DataFrame) -> DataFrame:
    """Valid quotes of normalized coins, with their fetch day."""
    return (staging.where(F.col("id").isNotNull() & F.col("name").isNotNull()
                          & F.col("symbol").isNotNull() & F.col("current_price").isNotNull()
                          & ~F.isnan("current_price"))
            .select(coin_id("id").alias("id"), "seq", "fetched_at", "current_price", day_key("fetched_at").alias(DAY)))


def hourly_prices(quotes: DataFrame) -> DataFrame:
    """Hourly statistics per coin, by fetch time."""
    hourly = quotes.groupBy("id", DAY, F.window("fetched_at", "1 hour")).agg(
        F.count(F.lit(1)).alias("quotes"),
        F.avg("current_price").alias("avg_price"),
        F.min("current_price").alias("min_price"),
        F.max("current_price").alias("max_price"))
    return hourly.select("id", F.col("window.start").alias("window_start"), "quotes",
                         "avg_price", "min_price", "max_price", DAY)


def hourly_price_stream(staging: DataFrame, quotes_root: str, hourly_root: str, checkpoint: str):
    """Keep hourly price statistics current from streamed staging rows.

    Quotes are stored by fetch day and the days a batch touches are summarized
    again, so a quote counts in its hour however late it arrives.
    """
    spark = staging.sparkSession
    return (hourly_quotes(staging).writeStream
            .foreachBatch(lambda batch, _: upsert_hourly_batch(spark, batch, quotes_root, hourly_root, hourly_prices))
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def gold_statistics(silver: DataFrame) -> DataFrame:
    """Streaming daily statistics per exact gold key over all rows received."""
    p = F.col("current_price")
    return silver.groupBy(*GOLD_KEYS).agg(
        F.avg(p).alias("avg_price_usd"), F.min(p).alias("min_price_usd"),
        F.max(p).alias("max_price_usd"), F.count(F.lit(1)).alias("records_count"),
    ).withColumn("last_updated", F.current_timestamp())


def upsert_stream(rows: DataFrame, root: str, keys, checkpoint: str):
    """Write an update-mode aggregate into a store, replacing rows by key."""
    spark = rows.sparkSession
    return (rows.writeStream.outputMode("update")
            .foreachBatch(lambda batch, _: replace_by_key(spark, batch, root, keys))
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


# Jobs over the tables in a folder.

def run_stream_ingest_responses(spark: SparkSession, base_dir: str) -> DataFrame:
    lake = new_lake(spark, "stream-ingest")
    drain(ingest_stream(table_stream(spark, base_dir, "api_responses"), lake, f"{lake.root}/_checkpoints"))
    return landed_rows(spark, lake)


def run_stream_bronze_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    run = new_run_dir(spark, "stream-bronze")
    drain(bronze_upsert_stream(table_stream(spark, base_dir, "staging_quotes"),
                                f"{run}/bronze", f"{run}/_checkpoints/bronze"))
    return scan_layer(spark, f"{run}/bronze").select(*MERGED_BRONZE_COLUMNS)


def run_stream_hourly_price_windows(spark: SparkSession, base_dir: str) -> DataFrame:
    run = new_run_dir(spark, "stream-hourly")
    drain(hourly_price_stream(table_stream(spark, base_dir, "staging_quotes"), f"{run}/quotes",
                               f"{run}/hourly", f"{run}/_checkpoints/hourly"))
    return scan_layer(spark, f"{run}/hourly", HOURLY_SCHEMA).drop(DAY)


def run_stream_gold_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    run = new_run_dir(spark, "stream-gold")
    gold = gold_statistics(table_stream(spark, base_dir, "silver_quotes"))
    drain(upsert_stream(gold, f"{run}/gold", list(GOLD_KEYS), f"{run}/_checkpoints/gold"))
    return scan_layer(spark, f"{run}/gold").select(
        "id", "name", "symbol", DAY, "avg_price_usd", "min_price_usd", "max_price_usd",
        "records_count", "last_updated")
