"""Views of the market over time against their reference SQL."""

import pytest

from quotelake.operators import history
from quotelake.operators import history_sql as sql
from tests.conftest import assert_same_rows, duck

CASES = [
    (history.run_coin_listing_changes, sql.COIN_LISTING_CHANGES_SQL),
    (history.run_market_index_per_day, sql.MARKET_INDEX_PER_DAY_SQL),
    (history.run_hourly_history_from_sparklines, sql.HOURLY_HISTORY_FROM_SPARKLINES_SQL),
    (history.run_next_day_forecast_backtest, sql.NEXT_DAY_FORECAST_BACKTEST_SQL),
]


@pytest.mark.parametrize("job,reference", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, tables_dir, job, reference):
    assert_same_rows(job(spark, tables_dir), duck(tables_dir), reference, rel=1e-7)
