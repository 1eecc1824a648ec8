"""Data-quality views: defects, duplicates, spelling collisions and lateness."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.functions.columns import CORE_FIELDS, all_present, coin_id, day_date, day_key
from quotelake.operators.clean import null_reasons
from quotelake.operators.quotes import valid_quotes
from quotelake.plans.storage import write_layer
from quotelake.session import new_run_dir
from quotelake.sources.tables import DAY, STAGING_COLUMNS, read_table, scan_layer

QUARANTINE_COLUMNS = ["seq", "fetched_at", DAY, "id", "name", "symbol", "current_price", "reason"]


def _count_if(cond) -> F.Column:
    return F.count(F.when(cond, F.lit(1)))


def data_quality_daily_report(staging: DataFrame) -> DataFrame:
    """Per landing day, every staging row counted by kind of defect."""
    price = F.col("current_price")
    stripped = F.trim("id")
    return staging.groupBy(DAY).agg(
        F.count(F.lit(1)).alias("rows"),
        _count_if(F.col("id").isNull()).alias("null_id"),
        _count_if(F.col("name").isNull()).alias("null_name"),
        _count_if(F.col("symbol").isNull()).alias("null_symbol"),
        _count_if(price.isNull()).alias("null_price"),
        _count_if(F.isnan(price)).alias("nan_price"),
        _count_if(~F.isnan(price) & (price <= 0)).alias("nonpositive_price"),
        _count_if(stripped == "").alias("blank_id"),
        _count_if((F.col("id") != stripped) & (stripped != "")).alias("padded_id"),
        (F.count(F.lit(1)) - F.countDistinct("seq")).alias("repeated_rows"),
        _count_if(F.col(DAY) != day_key("fetched_at")).alias("late_rows"),
    )


def duplicate_quotes_report(staging: DataFrame) -> DataFrame:
    """Raw id-days that the bronze dedupe collapses, and whether prices disagree.

    All NaN prices count as one value (Spark compares NaN equal to NaN in
    grouping and distinct).
    """
    groups = valid_quotes(staging).groupBy("id", DAY).agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("seq").alias("quotes"),
        F.countDistinct("current_price").alias("prices"),
        F.min("fetched_at").alias("first_fetched"),
        F.max("fetched_at").alias("last_fetched"))
    return groups.where(F.col("rows") > 1)


def _distinct_members(df: DataFrame, keys: list[str], member: str, count_name: str,
                      list_name: str, min_members: int = 2) -> DataFrame:
    """Groups of ``keys`` holding at least ``min_members`` distinct ``member``
    values, with the members sorted by code point.

    Members are made distinct first (a shuffle on key + member), so each
    group's list holds each value once and never more than the group's
    distinct members.
    """
    pairs = df.select(*keys, member).distinct()
    groups = pairs.groupBy(*keys).agg(
        F.count(F.lit(1)).alias(count_name),
        F.array_sort(F.collect_list(member)).alias(list_name))
    return groups.where(F.col(count_name) >= min_members)


def id_variant_collisions(staging: DataFrame) -> DataFrame:
    """Raw id spellings that bronze keeps apart but silver merges into one id."""
    rows = valid_quotes(staging).select(coin_id("id").alias("norm_id"), DAY,
                                        F.col("id").alias("raw_id"))
    return _distinct_members(rows, ["norm_id", DAY], "raw_id", "variants", "raw_ids")


def coin_symbol_conflicts(staging: DataFrame) -> DataFrame:
    """Normalized symbols used by more than one normalized coin on a day."""
    rows = valid_quotes(staging).select(coin_id("symbol").alias("symbol"), DAY,
                                        coin_id("id").alias("id"))
    return _distinct_members(rows, ["symbol", DAY], "id", "coins", "ids")


def name_case_splits(silver: DataFrame) -> DataFrame:
    """Silver coin-days split over several gold groups by name or symbol spelling."""
    pairs = silver.select("id", DAY, "name", "symbol").distinct()
    groups = pairs.groupBy("id", DAY).agg(
        F.count(F.lit(1)).alias("groups"),
        F.array_sort(F.collect_set("name")).alias("names"))
    return groups.where(F.col("groups") > 1)


def late_arrivals(staging: DataFrame) -> DataFrame:
    """Rows per UTC fetch day and landing delay in calendar days."""
    fetch_day = day_key("fetched_at")
    lag = F.datediff(day_date(DAY), day_date(fetch_day)).cast("int")
    return (staging.select(fetch_day.alias("fetch_day"), lag.alias("lag_days"))
                   .groupBy("fetch_day", "lag_days").agg(F.count(F.lit(1)).alias("rows")))


def stale_payload_quotes(staging: DataFrame, max_hours: float = 24.0) -> DataFrame:
    """Quotes whose payload time is missing, unreadable or older than
    ``max_hours`` at fetch time; landed copies once."""
    quotes = staging.select("seq", "id", "fetched_at", "last_updated").dropDuplicates(["seq"])
    updated = F.col("last_updated").try_cast("timestamp")
    lag_hours = (F.unix_micros("fetched_at") - F.unix_micros("payload_updated")) / 3.6e9
    out = (quotes.withColumn("payload_updated", updated)
                 .withColumn("staleness_hours", lag_hours))
    return (out.where(F.col("payload_updated").isNull() | (F.col("staleness_hours") > max_hours))
               .select("seq", "id", "fetched_at", "payload_updated", "staleness_hours"))


def drop_incomplete_quotes(staging: DataFrame) -> DataFrame:
    """Staging rows carrying every core field; everything else stays."""
    return staging.where(all_present(CORE_FIELDS))


def quarantine_invalid_quotes(staging: DataFrame) -> DataFrame:
    """Rows bronze validation drops, each with the NULL fields that condemn it."""
    return (staging.withColumn("reason", null_reasons(CORE_FIELDS))
                   .where(F.col("reason").isNotNull())
                   .select(*QUARANTINE_COLUMNS))


def sparkline_points(staging: DataFrame) -> DataFrame:
    """One row per point of each quote's sparkline (null points kept)."""
    quotes = (staging.where(F.col("sparkline.price").isNotNull())
                     .select("seq", "id", "fetched_at", F.col("sparkline.price").alias("points"))
                     .dropDuplicates(["seq"]))
    return quotes.select("seq", "id", "fetched_at",
                         F.posexplode("points").alias("idx", "price"))


def sparkline_summary(staging: DataFrame) -> DataFrame:
    """Per quote with a sparkline: point count, ends, extremes and change.

    Uses only non-null points, in list order; everything runs as built-in
    array functions inside the scan's code-generated stage.
    """
    quotes = (staging.where(F.col("sparkline.price").isNotNull())
                     .select("seq", "id", F.filter("sparkline.price", lambda x: x.isNotNull())
                             .alias("p"))
                     .dropDuplicates(["seq"]))
    first = F.element_at("p", 1)
    last = F.element_at("p", -1)
    has = F.size("p") > 0
    return quotes.select(
        "seq", "id", F.size("p").alias("points"),
        F.when(has, first).alias("first_price"),
        F.when(has, last).alias("last_price"),
        F.when(has, F.array_min("p")).alias("min_price"),
        F.when(has, F.array_max("p")).alias("max_price"),
        F.when(has & (first != 0), (last / first - 1) * 100).alias("change_pct"))


def scan_days(staging: DataFrame, days) -> DataFrame:
    """Rows landed on any of ``days`` (YYYYMMDD strings), all columns unchanged."""
    return staging.where(F.col(DAY).isin(sorted(set(days))))


def march_2025_days() -> list[str]:
    """Every day key of March 2025."""
    return [f"202503{d:02d}" for d in range(1, 32)]


# Jobs over the tables in a folder.

def run_data_quality_daily_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build the per-day defect report, write it partitioned by day, return it."""
    report = data_quality_daily_report(read_table(spark, base_dir, "staging_quotes"))
    root = f"{new_run_dir(spark, 'quality')}/data_quality_daily"
    write_layer(report, root)
    return scan_layer(spark, root, report.schema).select(*report.columns)


def run_duplicate_quotes_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return duplicate_quotes_report(read_table(spark, base_dir, "staging_quotes"))


def run_id_variant_collisions(spark: SparkSession, base_dir: str) -> DataFrame:
    return id_variant_collisions(read_table(spark, base_dir, "staging_quotes"))


def run_coin_symbol_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    return coin_symbol_conflicts(read_table(spark, base_dir, "staging_quotes"))


def run_name_case_splits(spark: SparkSession, base_dir: str) -> DataFrame:
    return name_case_splits(read_table(spark, base_dir, "silver_quotes"))


def run_late_arrivals(spark: SparkSession, base_dir: str) -> DataFrame:
    return late_arrivals(read_table(spark, base_dir, "staging_quotes"))


def run_stale_payload_quotes(spark: SparkSession, base_dir: str) -> DataFrame:
    return stale_payload_quotes(read_table(spark, base_dir, "staging_quotes"))


def run_drop_incomplete_quotes(spark: SparkSession, base_dir: str) -> DataFrame:
    return drop_incomplete_quotes(read_table(spark, base_dir, "staging_quotes")).select(*STAGING_COLUMNS)


def run_quarantine_invalid_quotes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Set invalid staging rows aside under ``quarantine/`` beside bronze."""
    bad = quarantine_invalid_quotes(read_table(spark, base_dir, "staging_quotes"))
    root = f"{new_run_dir(spark, 'quarantine')}/quarantine"
    write_layer(bad, root)
    return scan_layer(spark, root, bad.schema).select(*QUARANTINE_COLUMNS)


def run_sparkline_points(spark: SparkSession, base_dir: str) -> DataFrame:
    return sparkline_points(read_table(spark, base_dir, "staging_quotes"))


def run_sparkline_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return sparkline_summary(read_table(spark, base_dir, "staging_quotes"))


def run_scan_layer_days(spark: SparkSession, base_dir: str) -> DataFrame:
    return scan_days(read_table(spark, base_dir, "staging_quotes"), march_2025_days())
