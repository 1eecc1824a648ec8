"""Data-quality views against their reference SQL."""

import pytest

from quotelake.operators import quality
from quotelake.operators import quality_sql as sql
from tests.conftest import assert_same_rows, duck

CASES = [
    (quality.run_data_quality_daily_report, sql.DATA_QUALITY_DAILY_REPORT_SQL),
    (quality.run_duplicate_quotes_report, sql.DUPLICATE_QUOTES_REPORT_SQL),
    (quality.run_id_variant_collisions, sql.ID_VARIANT_COLLISIONS_SQL),
    (quality.run_coin_symbol_conflicts, sql.COIN_SYMBOL_CONFLICTS_SQL),
    (quality.run_name_case_splits, sql.NAME_CASE_SPLITS_SQL),
    (quality.run_late_arrivals, sql.LATE_ARRIVALS_SQL),
    (quality.run_stale_payload_quotes, sql.STALE_PAYLOAD_QUOTES_SQL),
    (quality.run_drop_incomplete_quotes, sql.DROP_INCOMPLETE_QUOTES_SQL),
    (quality.run_quarantine_invalid_quotes, sql.QUARANTINE_INVALID_QUOTES_SQL),
    (quality.run_sparkline_points, sql.SPARKLINE_POINTS_SQL),
    (quality.run_sparkline_summary, sql.SPARKLINE_SUMMARY_SQL),
    (quality.run_scan_layer_days, sql.SCAN_LAYER_DAYS_SQL),
]


@pytest.mark.parametrize("job,reference", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, tables_dir, job, reference):
    assert_same_rows(job(spark, tables_dir), duck(tables_dir), reference)


def test_scan_keeps_day_as_string(spark, tables_dir):
    df = quality.run_scan_layer_days(spark, tables_dir)
    assert dict(df.dtypes)["anomesdia"] == "string"
    assert df.where("anomesdia < '20250301' or anomesdia > '20250331'").count() == 0


def test_null_reasons_in_field_order(spark):
    from quotelake.operators.clean import null_reasons
    rows = spark.createDataFrame(
        [("a", None, "s", None), (None, "n", None, 1.0), ("a", "n", "s", float("nan"))],
        "id string, name string, symbol string, current_price double")
    got = [r[0] for r in rows.select(null_reasons()).collect()]
    assert got == ["name,current_price", "id,symbol", None]
