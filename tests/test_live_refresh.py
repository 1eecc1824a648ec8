"""The live refresh: streamed responses reach gold, whatever their order."""

import json
from datetime import datetime

import pytest

from quotelake.plans import catalog
from quotelake.streaming import refresh, streaming_sql
from quotelake.streaming.jobs import drain
from tests.conftest import assert_same_rows, duck

SCHEMA = "response_id long, page int, fetched_at timestamp, status int, body string"


def test_matches_reference_sql(spark, tables_dir):
    assert_same_rows(refresh.run_near_real_time_refresh(spark, tables_dir), duck(tables_dir),
                     streaming_sql.NEAR_REAL_TIME_REFRESH_SQL, ignore=["last_updated"])


def coin(price, name="A"):
    return {"id": "a", "symbol": "a", "name": name, "current_price": price}


@pytest.mark.parametrize("order", [(0, 1, 2), (2, 1, 0)])
def test_corrections_displace_and_a_stopped_batch_is_finished(spark, tmp_path, monkeypatch, order):
    """Made-up responses arrive one by one; the second batch is stopped after landing."""
    nine, ten = datetime(2025, 3, 1, 9), datetime(2025, 3, 1, 10)
    responses = [(1, 1, nine, 200, json.dumps([coin(1.0, "Old")])), (2, 1, ten, 200, json.dumps([coin(2.0), coin(3.0)])),
                 (3, 1, nine, 429, "wait")]
    lake = refresh.live_lake(spark, str(tmp_path / "lake"))
    history = spark.createDataFrame([(10**12, ten, "20250301", "a", "a", "History", 9.0)],
                                    "seq long, fetched_at timestamp, anomesdia string, id string, symbol string,"
                                    " name string, current_price double")
    lake.layer("staging").write(refresh.landed_columns(history))

    def run():
        stream = spark.readStream.schema(SCHEMA).option("recursiveFileLookup", "true").parquet(str(tmp_path / "in"))
        drain(refresh.refresh_stream(stream, lake, str(tmp_path / "checkpoint")))

    for step, i in enumerate(order):
        spark.createDataFrame([responses[i]], SCHEMA).write.parquet(str(tmp_path / "in" / str(step)))
        if step == 1:
            with monkeypatch.context() as m:
                m.setattr(refresh.VersionedLake, "catch_up", None)
                with pytest.raises(Exception):
                    run()
        run()
    gold = [(r["name"], r["avg_price_usd"], r["records_count"]) for r in lake.layer("gold").read().collect()]
    assert gold == [("A", 3.0, 1)] and spark.table(catalog.GOLD_TABLE).count() == 1
    assert lake.layer("staging").read().count() == 4
    assert [(r["status"], r["body"]) for r in lake.layer("rejected").read().collect()] == [(429, "wait")]
