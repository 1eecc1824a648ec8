"""Lineage, relative prices, forecast features, period reports and coin lookups
against their reference SQL."""

import pytest
from pyspark.sql import functions as F

from quotelake.operators import lineage, relative
from quotelake.operators import lineage_sql as sql
from quotelake.plans import lookup, periods
from quotelake.plans.versions import DayStore
from quotelake.session import new_run_dir
from quotelake.sources.tables import read_table
from tests.conftest import assert_same_rows, duck

CASES = [
    (lineage.run_quote_lineage, sql.QUOTE_LINEAGE_SQL),
    (relative.run_prices_in_lead_coin, sql.PRICES_IN_LEAD_COIN_SQL),
    (relative.run_forecast_features_daily, sql.FORECAST_FEATURES_DAILY_SQL),
    (periods.run_price_report_by_period, sql.PRICE_REPORT_BY_PERIOD_SQL),
    (lookup.run_coin_history_lookup, sql.COIN_HISTORY_LOOKUP_SQL),
]


@pytest.mark.parametrize("job,reference", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, tables_dir, job, reference):
    assert_same_rows(job(spark, tables_dir), duck(tables_dir), reference, rel=1e-7)


def test_adding_a_day_again_changes_nothing(spark, small_dir):
    staging = read_table(spark, small_dir, "staging_quotes")
    daily = DayStore(spark, new_run_dir(spark, "daily"))
    days = sorted(r[0] for r in staging.select("anomesdia").distinct().collect())[:5]
    periods.add_days(daily, staging, days)
    before = sorted(map(tuple, periods.price_report(daily).collect()))
    periods.add_days(daily, staging, days[1:3])
    assert sorted(map(tuple, periods.price_report(daily).collect())) == before


def test_lookup_skips_files_of_other_coins(spark, small_dir):
    path = new_run_dir(spark, "by-coin")
    quotes = read_table(spark, small_dir, "staging_quotes")
    lookup.store_by_coin(quotes.where("id IS NOT NULL"), path)
    plan = lookup.quotes_of_coin(spark, path, "aurelix")._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(coin), EqualTo(coin,aurelix)]" in plan
    ranges = spark.read.parquet(path).groupBy(F.input_file_name()).agg(F.min("coin").alias("low"), F.max("coin").alias("high")).collect()
    assert sum(r.high < s.low for r in ranges for s in ranges) >= len(ranges) * (len(ranges) - 1) // 2 - len(ranges)
