"""What became of every landed quote."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.functions.columns import CORE_FIELDS, all_present, coin_id, label
from quotelake.sources.tables import DAY, read_table


def quote_lineage(staging: DataFrame) -> DataFrame:
    """One row per landed quote: whether it was ``invalid``, ``displaced`` by a newer
    quote of its raw id and day or ``published``, and the gold row it counts in.

    Winners are found by a partial aggregate, so a coin polled all day is no hot
    spot; invalid quotes, whose ids may be null, stay out of the join.
    """
    quotes = staging.dropDuplicates(["seq"]).select("seq", "fetched_at", DAY, *CORE_FIELDS)
    valid = quotes.where(all_present())
    newest = F.max_by(F.struct(F.col("seq").alias("winner_seq"), coin_id("id").alias("gold_id"),
                               label("name").alias("gold_name"), coin_id("symbol").alias("gold_symbol")),
                      F.struct("fetched_at", "seq"))
    winners = valid.groupBy("id", DAY).agg(newest.alias("winner")).select("id", DAY, "winner.*")
    outcome = F.when(F.col("seq") == F.col("winner_seq"), "published").otherwise("displaced")
    traced = valid.join(winners, ["id", DAY]).select(
        "seq", DAY, outcome.alias("outcome"), "winner_seq", "gold_id", "gold_name", "gold_symbol")
    lost = quotes.where(~all_present()).select("seq", DAY, F.lit("invalid").alias("outcome"))
    return traced.unionByName(lost, allowMissingColumns=True)


def run_quote_lineage(spark: SparkSession, base_dir: str) -> DataFrame:
    return quote_lineage(read_table(spark, base_dir, "staging_quotes"))
