"""Views across layers: row counts, freshness and gold-to-silver reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotelake.functions.columns import days_between_keys
from quotelake.operators.aggregate import layer_counts
from quotelake.sources.tables import DAY, read_table

# Layer names and the table that holds each.
LAYER_TABLES = {"staging": "staging_quotes", "bronze": "bronze_quotes",
                "silver": "silver_quotes", "gold": "gold_history"}


def layer_freshness(layers: dict[str, DataFrame], reference: str = "staging") -> DataFrame:
    """Latest day of each layer and how many calendar days it trails ``reference``.

    Each layer reduces to one row before the rows meet, so the final window
    spans only as many rows as there are layers.
    """
    parts = [df.agg(F.max(DAY).alias("latest_day")).select(F.lit(name).alias("layer"), "latest_day")
             for name, df in layers.items()]
    latest = parts[0]
    for p in parts[1:]:
        latest = latest.unionByName(p)
    ref = F.max(F.when(F.col("layer") == reference, F.col("latest_day"))).over(Window.partitionBy())
    return latest.select("layer", "latest_day",
                         days_between_keys(ref, F.col("latest_day")).cast("int").alias("days_behind"))


def gold_silver_reconciliation(silver: DataFrame, gold: DataFrame) -> DataFrame:
    """Per day: silver rows against the counts of the latest gold run per key."""
    keys = ["id", "name", "symbol", DAY]
    newest = F.max("last_updated").over(Window.partitionBy(*keys))
    latest_gold = gold.withColumn("_newest", newest).where(F.col("last_updated") == F.col("_newest"))
    g = latest_gold.groupBy(DAY).agg(F.sum("records_count").alias("gold_records"))
    s = silver.groupBy(DAY).agg(F.count(F.lit(1)).alias("silver_rows"))
    both = s.join(g, DAY, "full_outer").na.fill(0, ["silver_rows", "gold_records"])
    return both.select(DAY, "silver_rows", "gold_records",
                       (F.col("silver_rows") == F.col("gold_records")).alias("matches"))


def run_layer_row_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return layer_counts({name: read_table(spark, base_dir, table)
                         for name, table in LAYER_TABLES.items()})


def run_layer_freshness(spark: SparkSession, base_dir: str) -> DataFrame:
    return layer_freshness({name: read_table(spark, base_dir, table)
                            for name, table in LAYER_TABLES.items()})


def run_gold_silver_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    return gold_silver_reconciliation(read_table(spark, base_dir, "silver_quotes"),
                                      read_table(spark, base_dir, "gold_history"))
