"""Object listings of the layer stores: day partitions, file sizes, lag.

A listing is any table with ``path`` (object key, starting with the layer
name), ``bucket`` and ``size_bytes``: a store inventory, or Spark's own
``binaryFile`` scan of a store with its content column pruned away.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.sources.tables import DAY, read_table

# A day partition is the first 'anomesdia=' followed by exactly eight digits
# and a '/' anywhere in the key.
DAY_PATTERN = r"anomesdia=(\d{8})/"
LAYERS = ["raw", "bronze", "silver", "gold"]
# Each layer and the layer built from it.
NEXT_LAYER = {"raw": "bronze", "bronze": "silver", "silver": "gold"}
SMALL_FILE_BYTES = 1048576


def with_day(listing: DataFrame) -> DataFrame:
    """Add ``layer`` (first path segment) and ``anomesdia``; keys without a
    valid day partition are dropped."""
    day = F.regexp_extract("path", DAY_PATTERN, 1)
    return (listing.withColumn("layer", F.split("path", "/", 2)[0])
                   .withColumn(DAY, day)
                   .where(F.col(DAY) != ""))


def discover_partitions(listing: DataFrame) -> DataFrame:
    """Distinct valid day partitions per layer, with file counts and bytes."""
    parts = with_day(listing).groupBy("layer", DAY).agg(
        F.min("bucket").alias("bucket"),
        F.count(F.lit(1)).alias("files"),
        F.sum("size_bytes").alias("bytes"))
    location = F.concat_ws("", "bucket", F.lit("/"), "layer", F.lit(f"/{DAY}="), DAY, F.lit("/"))
    return parts.select("layer", DAY, location.alias("location"), "files", "bytes")


def data_files(listing: DataFrame) -> DataFrame:
    """Parquet data files: no hidden last segment and not under ``_temporary``."""
    last = F.element_at(F.split("path", "/"), -1)
    return listing.where(F.col("path").endswith(".parquet")
                         & ~last.startswith(".")
                         & ~F.col("path").contains("/_temporary/"))


def layer_storage_usage(listing: DataFrame, small_bytes: int = SMALL_FILE_BYTES) -> DataFrame:
    """Data files, bytes and small files per layer and day, to size compaction."""
    files = with_day(data_files(listing))
    return files.groupBy("layer", DAY).agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("size_bytes").alias("bytes"),
        F.count(F.when(F.col("size_bytes") < small_bytes, 1)).alias("small_files"),
        (F.sum("size_bytes") / F.count(F.lit(1))).alias("avg_file_bytes"))


def unpublished_days(listing: DataFrame) -> DataFrame:
    """Days a layer holds that the layer built from it has not produced yet."""
    days = with_day(listing).select("layer", DAY).distinct()
    pairs = F.create_map(*[F.lit(x) for kv in NEXT_LAYER.items() for x in kv])
    have = days.withColumn("next_layer", pairs[F.col("layer")]).where(F.col("next_layer").isNotNull())
    done = days.select(F.col("layer").alias("next_layer"), DAY)
    return have.join(done, ["next_layer", DAY], "left_anti").select("layer", "next_layer", DAY)


def listing_from_store(spark: SparkSession, root: str, bucket: str) -> DataFrame:
    """List a store with Spark (paths and sizes only) as a listing table."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .load(root).select("path", "length", "modificationTime"))
    # Keys are paths relative to the root: whatever follows the root's path
    # (scheme and authority aside) in each file's URI.
    root_path = root.rstrip("/").split(":", 1)[-1].lstrip("/") + "/"
    start = F.locate(root_path, F.col("path")) + F.lit(len(root_path))
    rel = F.col("path").substr(start, F.length("path"))
    return files.select(rel.alias("path"), F.lit(bucket).alias("bucket"),
                        F.col("length").alias("size_bytes"),
                        F.col("modificationTime").alias("modified_at"))


def run_discover_partitions(spark: SparkSession, base_dir: str) -> DataFrame:
    return discover_partitions(read_table(spark, base_dir, "layer_objects"))


def run_layer_storage_usage(spark: SparkSession, base_dir: str) -> DataFrame:
    return layer_storage_usage(read_table(spark, base_dir, "layer_objects"))


def run_unpublished_days(spark: SparkSession, base_dir: str) -> DataFrame:
    return unpublished_days(read_table(spark, base_dir, "layer_objects"))
