"""Response gating, parsing, landing and profiling against reference SQL."""

import pytest
from quotelake.sources import responses


def made_up_responses(spark):
    # Response bodies made up for the test: a nested record, a whole-number
    # price, an empty page, broken JSON, an error object and a rate limit.
    rows = [
        (1, 1, "2024-01-05 10:00:00", 200,
         '[{"id":"alpha","name":"Alpha","symbol":"alp","current_price":1.5,"sparkline":{"price":[1.4,null,1.5]}}]'),
        (2, 1, "2024-01-06 10:00:00", 200, '[{"id":"alpha","name":"Alpha","symbol":"alp","current_price":2}]'),
        (3, 1, "2024-01-06 11:00:00", 200, "[]"),
        (4, 1, "2024-01-06 12:00:00", 200, "not json"),
        (5, 1, "2024-01-06 12:30:00", 200, '{"error":"oops"}'),
        (6, 1, "2024-01-06 13:00:00", 429, '{"error":"rate limited"}'),
    ]
    return spark.createDataFrame(rows, "response_id long, page int, fetched_at string, status int, body string") \
        .selectExpr("response_id", "page", "cast(fetched_at as timestamp) as fetched_at", "status", "body")


def test_gate_reasons(spark):
    got = {r.response_id: (r.accepted, r.reason, r.records)
           for r in responses.gate_responses(made_up_responses(spark)).collect()}
    assert got == {1: (True, None, 1), 2: (True, None, 1), 3: (True, None, 0),
                   4: (False, "malformed", None), 5: (False, "not_array", None),
                   6: (False, "status", None)}


def test_parse_widens_and_keeps_nested(spark):
    rows = {r.response_id: r for r in responses.parse_snapshots(made_up_responses(spark)).collect()}
    assert set(rows) == {1, 2}
    assert rows[2].current_price == 2.0 and isinstance(rows[2].current_price, float)
    assert rows[1].sparkline_price == [1.4, None, 1.5]
