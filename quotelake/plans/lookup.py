"""A copy of the quote history in which single coins are quick to find."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.functions.columns import coin_id
from quotelake.session import new_run_dir
from quotelake.sources.tables import read_table

COIN = "coin"


def store_by_coin(quotes: DataFrame, path: str) -> None:
    """Write quotes sorted by coin, with a Bloom filter on the coin.

    Files cover ranges of (coin, seq), so a coin with much of the history spreads
    over several, and the others share few.
    """
    keyed = quotes.withColumn(COIN, coin_id("id"))
    (keyed.repartitionByRange(COIN, "seq").sortWithinPartitions(COIN, "seq").write
     .option(f"parquet.bloom.filter.enabled#{COIN}", "true").parquet(path))


def quotes_of_coin(spark: SparkSession, path: str, coin: str) -> DataFrame:
    """All stored quotes of a coin.  The filter reaches the scan, where statistics
    and Bloom filters rule out the row groups of other coins."""
    return spark.read.parquet(path).where(F.col(COIN) == coin).drop(COIN)


def run_coin_history_lookup(spark: SparkSession, base_dir: str, coin: str = "aurelix") -> DataFrame:
    path = f"{new_run_dir(spark, 'by-coin')}/quotes"
    store_by_coin(read_table(spark, base_dir, "staging_quotes"), path)
    return quotes_of_coin(spark, path, coin)
