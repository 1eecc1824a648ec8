"""Physical plans: pushed filters, pruned columns, shuffles where intended,
no Python in the hot path."""

from quotelake.operators import market
from quotelake.plans import layers
from quotelake.sources.tables import read_table, scan_layer


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_null_filter_and_columns_reach_the_scan(spark, small_dir):
    text = plan(layers.run_daily_price_summary(spark, small_dir))
    assert "PushedFilters: [IsNotNull(id), IsNotNull(name), IsNotNull(symbol), IsNotNull(current_price)" in text
    # Gold needs seven staging columns; the payload columns are never read.
    assert "market_cap" not in text.split("ReadSchema:")[1].split("\n")[0]


def test_silver_adds_no_shuffle(spark, small_dir):
    bronze = read_table(spark, small_dir, "bronze_quotes")
    assert "Exchange" not in plan(layers.to_silver(bronze))


def test_dedupe_limits_before_the_shuffle(spark, small_dir):
    text = plan(layers.to_bronze(read_table(spark, small_dir, "staging_quotes")))
    assert "WindowGroupLimit" in text and "Partial" in text


def test_gold_aggregates_partially(spark, small_dir):
    text = plan(layers.to_gold(read_table(spark, small_dir, "silver_quotes")))
    assert text.count("HashAggregate") >= 2 and "partial_avg" in text


def test_no_python_in_analytics(spark, small_dir):
    for job in (market.run_weekly_ohlc, market.run_top_movers_per_day, market.run_intraday_price_stats,
                layers.run_daily_price_summary):
        text = plan(job(spark, small_dir))
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_day_filter_prunes_partitions(spark, small_dir, tmp_path):
    staging = read_table(spark, small_dir, "staging_quotes")
    root = str(tmp_path / "raw")
    staging.write.partitionBy("anomesdia").parquet(root)
    df = scan_layer(spark, root, days=["20250105"])
    text = plan(df)
    assert "PartitionFilters: [isnotnull(anomesdia" in text and "20250105" in text
    assert dict(df.dtypes)["anomesdia"] == "string"


def test_layer_scan_for_several_days_prunes_to_them(spark, small_dir, tmp_path):
    staging = read_table(spark, small_dir, "staging_quotes")
    root = str(tmp_path / "bronze")
    staging.write.partitionBy("anomesdia").parquet(root)
    days = sorted(r[0] for r in staging.select("anomesdia").distinct().collect())[:2]
    df = scan_layer(spark, root, days=days)
    assert {r[0] for r in df.select("anomesdia").distinct().collect()} == set(days)
    partition_filters = plan(df).split("PartitionFilters: ")[1].split("]")[0]
    assert all(d in partition_filters for d in days)
