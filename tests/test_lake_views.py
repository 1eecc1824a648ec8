"""Cross-layer, run-log and listing views against their reference SQL."""

import pytest

from quotelake.operators import lake, lake_sql, runs, runs_sql
from quotelake.plans import publish
from quotelake.sources import listing, listing_sql
from tests.conftest import assert_same_rows, duck

CASES = [
    (lake.run_layer_row_counts, lake_sql.LAYER_ROW_COUNTS_SQL),
    (lake.run_layer_freshness, lake_sql.LAYER_FRESHNESS_SQL),
    (lake.run_gold_silver_reconciliation, lake_sql.GOLD_SILVER_RECONCILIATION_SQL),
    (runs.run_run_health, runs_sql.RUN_HEALTH_SQL),
    (runs.run_restart_plan, runs_sql.RESTART_PLAN_SQL),
    (runs.run_step_duration_stats, runs_sql.STEP_DURATION_STATS_SQL),
    (listing.run_discover_partitions, listing_sql.DISCOVER_PARTITIONS_SQL),
    (listing.run_layer_storage_usage, listing_sql.LAYER_STORAGE_USAGE_SQL),
    (listing.run_unpublished_days, listing_sql.UNPUBLISHED_DAYS_SQL),
    (publish.run_catalog_publish, listing_sql.CATALOG_PARTITIONS_SQL),
]


@pytest.mark.parametrize("job,reference", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, tables_dir, job, reference):
    assert_same_rows(job(spark, tables_dir), duck(tables_dir), reference)


def test_catalog_registers_only_valid_days(spark, tables_dir):
    parts = publish.run_catalog_publish(spark, tables_dir)
    for table in ("silver.coins", "gold.coin_aggregates"):
        shown = {r[0].split("=", 1)[1] for r in spark.sql(f"SHOW PARTITIONS {table}").collect()}
        listed = {r[0] for r in parts.where(f"table_name = '{table}'").select("anomesdia").collect()}
        assert shown == listed
        assert all(len(d) == 8 and d.isdigit() for d in shown)


def test_listing_rules_on_made_up_keys(spark):
    # Object keys made up for the test: markers, side files and bad day keys.
    keys = ["silver/anomesdia=20240105/part-0.parquet", "silver/anomesdia=20240105/part-1.parquet",
            "silver/anomesdia=20240112/part-0.parquet", "silver/anomesdia=2024011/part-0.parquet",
            "silver/anomesdia=__HIVE_DEFAULT_PARTITION__/part-0.parquet", "silver/_SUCCESS",
            "silver/_temporary/0/anomesdia=20240119/part-0.parquet"]
    df = spark.createDataFrame([(k, "lake", 10) for k in keys], "path string, bucket string, size_bytes long")
    days = sorted(r.anomesdia for r in listing.discover_partitions(df).collect())
    assert days == ["20240105", "20240112", "20240119"]
    usage = {r.anomesdia: r.files for r in listing.layer_storage_usage(df).collect()}
    assert usage == {"20240105": 2, "20240112": 1}
