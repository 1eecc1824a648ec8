"""Publishing the silver and gold stores from an object listing, and reading
the published tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.plans import catalog
from quotelake.plans.storage import write_layer
from quotelake.session import new_run_dir
from quotelake.sources.listing import with_day
from quotelake.sources.tables import DAY, read_table, scan_layer

# Published table of each store prefix, with its declared columns.
PUBLISHED = {
    "silver": (catalog.SILVER_TABLE, catalog.SILVER_COLUMNS),
    "gold": (catalog.GOLD_TABLE, catalog.GOLD_COLUMNS),
}


def catalog_partitions(listing: DataFrame) -> DataFrame:
    """One ``(table_name, anomesdia, location)`` per valid day of the silver
    and gold stores, however many objects it holds."""
    names = F.create_map(*[F.lit(x) for layer, (table, _) in PUBLISHED.items()
                           for x in (layer, table)])
    days = (with_day(listing.where(F.col("path").startswith("silver/")
                                   | F.col("path").startswith("gold/")))
            .groupBy("layer", DAY).agg(F.min("bucket").alias("bucket")))
    location = F.concat_ws("", "bucket", F.lit("/"), "layer", F.lit(f"/{DAY}="), DAY, F.lit("/"))
    return days.select(names[F.col("layer")].alias("table_name"), DAY, location.alias("location"))


def publish_catalog(spark: SparkSession, partitions: DataFrame, store_root: str,
                    database_root: str | None = None) -> dict[str, list[str]]:
    """Create the databases and tables and register every listed day.

    Locations in ``partitions`` are relative to ``store_root`` (bucket, then
    key prefix).  Publishing twice registers nothing new.
    """
    registered = {}
    for layer, (table, columns) in PUBLISHED.items():
        catalog.publish_table(spark, table, f"{store_root}/{layer}", columns, database_root)
        rows = (partitions.where(F.col("table_name") == table)
                .select(DAY, F.concat(F.lit(store_root.rstrip("/") + "/"), "location")
                        .alias("location")))
        registered[table] = catalog.register_partitions(spark, table, rows)
    return registered


def run_catalog_publish(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish both tables from the store listing, twice (the second changes
    nothing), and return the registered partitions."""
    run = new_run_dir(spark, "catalog")
    parts = catalog_partitions(read_table(spark, base_dir, "layer_objects"))
    root = f"{run}/partitions"
    parts.write.parquet(root)
    parts = spark.read.parquet(root)
    for _ in range(2):
        publish_catalog(spark, parts, f"{run}/stores", f"{run}/catalog")
    return parts


def publish_store(spark: SparkSession, files: DataFrame, root: str, table: str,
                  columns, database_root: str | None = None) -> DataFrame:
    """Lay ``files`` out as a day-partitioned store, publish it as ``table``
    over all its days and return the table's rows.

    They are read from this store's files, as the table's name may turn to another
    store before they are used.
    """
    write_layer(files, root)
    catalog.publish_table(spark, table, root, columns, database_root)
    catalog.register_partitions(spark, table, catalog.layer_partitions(scan_layer(spark, root), root))
    return scan_layer(spark, root, spark.table(table).schema, catalog.registered_days(spark, table))


def run_published_coins_view(spark: SparkSession, base_dir: str) -> DataFrame:
    run = new_run_dir(spark, "published-silver")
    return publish_store(spark, read_table(spark, base_dir, "silver_quotes"), f"{run}/silver",
                         catalog.SILVER_TABLE, catalog.SILVER_COLUMNS, f"{run}/catalog")


def run_published_aggregates_view(spark: SparkSession, base_dir: str) -> DataFrame:
    run = new_run_dir(spark, "published-gold")
    return publish_store(spark, read_table(spark, base_dir, "gold_history"), f"{run}/gold",
                         catalog.GOLD_TABLE, catalog.GOLD_COLUMNS, f"{run}/catalog")
