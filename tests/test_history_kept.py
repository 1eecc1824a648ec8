"""Nothing that was landed is lost: late quotes, stored columns, published days
and valid responses.  The quotes and bodies are made up for the tests."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest

from quotelake.plans import catalog
from quotelake.plans.layers import publish_layer, to_bronze
from quotelake.plans.storage import write_layer
from quotelake.session import new_run_dir
from quotelake.sources import responses
from quotelake.sources.responses import gate_responses
from quotelake.sources.tables import read_table, scan_layer
from quotelake.streaming.jobs import hourly_prices, hourly_quotes
from quotelake.streaming.upsert import upsert_hourly_batch

QUOTE = "seq long, fetched_at timestamp, id string, symbol string, name string, current_price double"


@pytest.mark.parametrize("body, reason", [
    ('[{"id":"a"}]', None), ('[{"id":"a","id":"b"}]', None), ("[]", None), (' [1, {"a": [2]}]\n', None),
    ('[{"id":"a"}] x', "malformed"), ("[1][2]", "malformed"), ("[1],[2]", "malformed"), ('[1],"c":2', "malformed"),
    ("[1", "malformed"), ("", "malformed"), ('{"a":1}', "not_array"), ("null", "not_array"), ("7", "not_array")])
@pytest.mark.parametrize("large", [1 << 25, 0])
def test_only_valid_json_arrays_are_accepted(spark, monkeypatch, body, reason, large):
    monkeypatch.setattr(responses, "LARGE", large)  # 0: every body is split first
    response = spark.createDataFrame([(1, 200, body)], "response_id long, status int, body string")
    assert gate_responses(response).first().reason == reason


def test_late_quotes_count_once_in_their_hour(spark):
    run, now = new_run_dir(spark, "late"), datetime(2025, 6, 30, 12, 5)
    late = (2, now - timedelta(days=30), "a", "a", "A", 4.0)
    batches = [[(1, now, "a", "a", "A", 2.0), (3, late[1], "A ", "a", "A", 2.0)], [late, late], [late]]
    for batch in batches:
        upsert_hourly_batch(spark, hourly_quotes(spark.createDataFrame(batch, QUOTE)), f"{run}/q", f"{run}/h", hourly_prices)
    found = scan_layer(spark, f"{run}/h").orderBy("window_start").collect()
    assert [(r.quotes, r.avg_price) for r in found] == [(2, 3.0), (1, 2.0)]


def test_a_new_table_gets_all_days_of_its_store(spark, small_dir):
    root = new_run_dir(spark, "published") + "/silver"
    write_layer(read_table(spark, small_dir, "silver_quotes"), root)
    days = sorted(r[0] for r in scan_layer(spark, root).select("anomesdia").distinct().collect())
    publish_layer(spark, catalog.SILVER_TABLE, root, catalog.SILVER_COLUMNS, days=days[-1:])
    assert catalog.registered_days(spark, catalog.SILVER_TABLE) == days


def test_split_bodies_give_the_same_records(spark, small_dir, monkeypatch):
    recorded = read_table(spark, small_dir, "api_responses")
    want = sorted(map(repr, responses.parse_snapshots(recorded).collect()))
    monkeypatch.setattr(responses, "LARGE", 0)
    assert sorted(map(repr, responses.parse_snapshots(recorded).collect())) == want


def test_elements_that_are_no_objects_are_reported(spark):
    made_up = spark.createDataFrame([(1, 200, '[{"id":1},5]')], "response_id long, status int, body string")
    found = {r.field: r for r in responses.schema_drift_report(made_up).collect()}
    assert (found["id"].n_integer, found["id"].n_missing, found["name"].n_missing) == (1, 1, 2)
