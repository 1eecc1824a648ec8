"""Reading the lake's tables and layer stores."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

DAY = "anomesdia"

# Columns of a landed staging row (one coin record of one fetch).
STAGING_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField(DAY, T.StringType()),
    T.StructField("id", T.StringType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("current_price", T.DoubleType()),
    T.StructField("market_cap", T.LongType()),
    T.StructField("market_cap_rank", T.LongType()),
    T.StructField("total_volume", T.DoubleType()),
    T.StructField("price_change_percentage_24h", T.DoubleType()),
    T.StructField("last_updated", T.StringType()),
    T.StructField("sparkline", T.StructType([
        T.StructField("price", T.ArrayType(T.DoubleType()))])),
])

STAGING_COLUMNS = [f.name for f in STAGING_SCHEMA.fields]


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one table ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(base_dir, name))


def with_string_day(schema: T.StructType) -> T.StructType:
    """``schema`` with the day key typed STRING (appended if absent)."""
    fields = [f for f in schema.fields if f.name != DAY]
    return T.StructType(fields + [T.StructField(DAY, T.StringType())])


def scan_layer(spark: SparkSession, root: str, schema: T.StructType | None = None,
               days: Iterable[str] | None = None, merge_schema: bool = False) -> DataFrame:
    """Read a day-partitioned layer store with its whole history.

    The day comes back from the directory names as a STRING, never as a
    number, because the read schema types it.  ``days`` becomes a filter on
    the partition column, so Spark lists and reads only those directories.
    ``merge_schema`` reconciles files written with different column sets.
    """
    reader = spark.read.option("mergeSchema", str(merge_schema).lower())
    if schema is None:
        df = reader.parquet(root)
        if DAY in df.columns and not isinstance(df.schema[DAY].dataType, T.StringType):
            # The session inferred the day as a number: read again with it
            # typed STRING so that every key keeps all of its digits.
            df = reader.schema(with_string_day(df.schema)).parquet(root)
    else:
        df = reader.schema(with_string_day(schema)).parquet(root)
    if days is not None:
        df = df.where(F.col(DAY).isin(sorted(set(days))))
    return df


def select_days(df: DataFrame, days: Iterable[str]) -> DataFrame:
    """Rows of a table whose landing day is in ``days``; the filter reaches the scan."""
    return df.where(F.col(DAY).isin(sorted(set(days))))
