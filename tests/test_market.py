"""Market analytics against their reference SQL on the sf0.01 and odd tables."""

from datetime import datetime

import duckdb
import pytest

from quotelake.operators import market
from quotelake.operators import market_sql as sql
from tests.conftest import assert_same_rows, duck

CASES = [
    (market.run_latest_quote_per_coin, sql.LATEST_QUOTE_PER_COIN_SQL),
    (market.run_coin_daily_returns, sql.COIN_DAILY_RETURNS_SQL),
    (market.run_rolling_7day_average, sql.ROLLING_7DAY_AVERAGE_SQL),
    (market.run_weekly_ohlc, sql.WEEKLY_OHLC_SQL),
    (market.run_top_movers_per_day, sql.TOP_MOVERS_PER_DAY_SQL),
    (market.run_market_cap_rank_changes, sql.MARKET_CAP_RANK_CHANGES_SQL),
    (market.run_coin_first_last_seen, sql.COIN_FIRST_LAST_SEEN_SQL),
    (market.run_missing_days_per_coin, sql.MISSING_DAYS_PER_COIN_SQL),
    (market.run_price_volatility_per_coin, sql.PRICE_VOLATILITY_PER_COIN_SQL),
    (market.run_market_dominance_per_day, sql.MARKET_DOMINANCE_PER_DAY_SQL),
    (market.run_market_totals_per_day, sql.MARKET_TOTALS_PER_DAY_SQL),
    (market.run_intraday_price_stats, sql.INTRADAY_PRICE_STATS_SQL),
    (market.run_forward_fill_daily_prices, sql.FORWARD_FILL_DAILY_PRICES_SQL),
    (market.run_coin_price_range_query, sql.COIN_PRICE_RANGE_QUERY_SQL),
]


@pytest.mark.parametrize("job,reference", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, tables_dir, job, reference):
    assert_same_rows(job(spark, tables_dir), duck(tables_dir), reference)


@pytest.fixture
def large_caps(spark, tmp_path):
    """Made-up quotes: the caps of the first day add up to more than a BIGINT holds."""
    rows = [(i, datetime(2025, 3, 1 + i // 4), f"2025030{1 + i // 4}", f"coin{i}", "c", "C", 1.0, cap, 2.0)
            for i, cap in enumerate([2**62, 2**62, 2**62, 2**61, 5, 15])]
    spark.createDataFrame(rows, "seq long, fetched_at timestamp, anomesdia string, id string, symbol string, name string,"
                          " current_price double, market_cap long, total_volume double"
                          ).coalesce(1).write.parquet(str(tmp_path / "staging_quotes.parquet"))
    return str(tmp_path)


def test_shares_of_a_day_whose_caps_exceed_a_bigint(spark, large_caps):
    shares = {r["id"]: r["share"] for r in market.run_market_dominance_per_day(spark, large_caps).collect()}
    assert shares == {"coin0": 2 / 7, "coin1": 2 / 7, "coin2": 2 / 7, "coin3": 1 / 7, "coin4": 0.25, "coin5": 0.75}


def test_totals_of_a_day_whose_caps_exceed_a_bigint(spark, large_caps):
    assert_same_rows(market.run_market_totals_per_day(spark, large_caps),
                     duckdb.connect(), sql.MARKET_TOTALS_PER_DAY_SQL.replace(
                         "staging_quotes", f"'{large_caps}/staging_quotes.parquet/*.parquet'"))
    exact = market.market_totals_per_day(spark.read.parquet(f"{large_caps}/staging_quotes.parquet"))
    assert {r["total_market_cap"] for r in exact.collect()} == {7 * 2**61, 20}


def test_price_trend_matches_reference_sql(spark, tables_dir):
    # Least squares over day numbers near 20,000 loses a few digits in either engine.
    assert_same_rows(market.run_price_trend_per_coin(spark, tables_dir), duck(tables_dir),
                     sql.PRICE_TREND_PER_COIN_SQL, rel=1e-6)


def test_daily_price_summary_matches_reference_sql(spark, tables_dir):
    from quotelake.plans import layers
    assert_same_rows(layers.run_daily_price_summary(spark, tables_dir), duck(tables_dir),
                     sql.DAILY_PRICE_SUMMARY_SQL, ignore=["last_updated"])
