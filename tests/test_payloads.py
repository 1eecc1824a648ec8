"""Typed payloads: every field lands, and drifted types read as one table."""

import json
from datetime import datetime

from quotelake.plans.payloads import land_payloads, read_payloads, run_typed_payload_history
from quotelake.plans.versions import DayStore
from quotelake.sources.tables import read_table
from tests.conftest import _norm


def landed(spark, tmp_path, bodies, status=200):
    """Land made-up bodies, one a day."""
    rows = [(i, 1, datetime(2025, 3, 1 + i), status, body) for i, body in enumerate(bodies)]
    store = DayStore(spark, str(tmp_path / "payloads"))
    land_payloads(spark.createDataFrame(rows, "response_id long, page int, fetched_at timestamp, status int, body string"), store)
    return store


def test_types_that_drift_are_widened_without_loss(spark, tmp_path):
    store = landed(spark, tmp_path, [
        '[{"id": "a", "price": 5, "cap": 9007199254740993, "roi": null, "path": {"points": []}, "tag": 7}]',
        '[{"id": "b ", "price": 0.1, "cap": 3, "roi": {"times": 2}, "path": {"points": [1, null, 2.5]}, "tag": "x"}, 5, null]',
        '[{"id": "c", "price": 1e3, "roi": {"times": 1.5, "currency": "usd"}, "never": null, "pos": 4.0}, "text", "{\\"id\\": 1}"]',
        "[]", "{}", "[", '[[1], {}]',
    ])
    found = read_payloads(store)
    types = dict(found.drop("pos").dtypes)
    assert types["price"] == "double" and types["cap"] == "bigint" and types["tag"] == "string"
    assert types["roi"] in ("struct<times:double,currency:string>", "struct<currency:string,times:double>")
    assert types["path"] == "struct<points:array<double>>" and "never" in types
    rows = found.drop("pos").collect()
    assert len(rows) == 9
    by_id = {r["id"]: r for r in rows if r["id"] is not None}
    assert set(by_id) == {"a", "b ", "c"}
    assert by_id["a"]["cap"] == 9007199254740993 and by_id["a"]["tag"] == "7" and by_id["a"]["roi"] is None
    assert by_id["a"]["path"]["points"] == [] and by_id["b "]["path"]["points"] == [1.0, None, 2.5]
    assert [by_id[k]["price"] for k in ("a", "b ", "c")] == [5.0, 0.1, 1000.0]
    assert by_id["b "]["roi"]["times"] == 2.0 and by_id["b "]["roi"]["currency"] is None


def test_later_landings_join_the_history_and_days_are_pruned(spark, tmp_path):
    store = landed(spark, tmp_path, ['[{"n": 1}]'])
    landed(spark, tmp_path, ['[{"n": 2}]', '[{"n": 2.5}]'])
    assert sorted(r["n"] for r in read_payloads(store).collect()) == [1.0, 2.0, 2.5]
    assert [r["n"] for r in read_payloads(store, ["20250302"]).collect()] == [2.5]


def test_nothing_accepted_lands_nothing(spark, tmp_path):
    assert landed(spark, tmp_path, ["[]", "oops"]).latest() == 0
    assert landed(spark, tmp_path, ['[{"n": 1}]'], status=500).latest() == 0
    assert read_payloads(DayStore(spark, str(tmp_path / "payloads"))).count() == 0


def test_recorded_responses_equal_their_json(spark, tables_dir):
    found = run_typed_payload_history(spark, tables_dir)
    fields = found.columns[3:]
    wanted = {}
    for r in read_table(spark, tables_dir, "api_responses").where("status = 200").collect():
        try:
            body = json.loads(r["body"])
        except ValueError:
            continue
        for pos, record in enumerate(body if isinstance(body, list) else []):
            wanted[r["response_id"], pos] = record if isinstance(record, dict) else {}
    rows = found.collect()
    assert len(rows) == len(wanted) and set(fields) == {name for record in wanted.values() for name in record}

    def same(got, sent):
        if isinstance(sent, dict):
            return all(same(v, sent.get(k)) for k, v in got.asDict().items())
        if isinstance(sent, list):
            return len(got) == len(sent) and all(map(same, got, sent))
        return got == sent

    for r in rows:
        for name in fields:
            sent = wanted[r["response_id"], r["pos"]].get(name)
            assert same(r[name], sent), (r["response_id"], r["pos"], name, _norm(r[name]), sent)
