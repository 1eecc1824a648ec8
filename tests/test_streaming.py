"""Streaming jobs: final results against reference SQL, and restarts."""

import pytest

from quotelake.plans.layers import to_gold
from quotelake.sources.tables import read_table
from quotelake.streaming import jobs, streaming_sql as sql
from tests.conftest import assert_same_rows, duck

CASES = [
    (jobs.run_stream_ingest_responses, sql.STREAM_INGEST_RESPONSES_SQL, ()),
    (jobs.run_stream_hourly_price_windows, sql.STREAM_HOURLY_PRICE_WINDOWS_SQL, ()),
    (jobs.run_stream_bronze_upsert, sql.STREAM_BRONZE_UPSERT_SQL, ("data_processamento",)),
    (jobs.run_stream_gold_upsert, sql.STREAM_GOLD_UPSERT_SQL, ("last_updated",)),
]


@pytest.mark.parametrize("job,reference,clock", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, tables_dir, job, reference, clock):
    assert_same_rows(job(spark, tables_dir), duck(tables_dir), reference, ignore=clock)


def test_gold_stream_restart_counts_no_row_twice(spark, small_dir, tmp_path):
    """Two files arrive in two runs of the stream; the second run resumes
    from the checkpoint and the result equals a batch over both files."""
    silver = read_table(spark, small_dir, "silver_quotes")
    landing = tmp_path / "landing"
    first, second = silver.randomSplit([0.5, 0.5], seed=7)
    first.write.parquet(str(landing / "a"))
    gold_root, checkpoint = str(tmp_path / "gold"), str(tmp_path / "cp")
    for part in ("a", "b"):
        if part == "b":
            second.write.parquet(str(landing / "b"))
        stream = spark.readStream.schema(silver.schema).option("recursiveFileLookup", "true") \
            .parquet(str(landing))
        jobs.upsert_stream(jobs.gold_statistics(stream), gold_root,
                           ["id", "name", "symbol", "anomesdia"], checkpoint).awaitTermination()
    got = spark.read.parquet(gold_root)
    want = to_gold(silver)
    cols = ["id", "name", "symbol", "anomesdia", "records_count"]
    assert sorted(got.select(*cols).collect()) == sorted(want.select(*cols).collect())


def test_gold_stream_writes_each_day_once(spark, tmp_path):
    """A day's rows come from several state partitions and go to one file.  The
    quotes are made up for the test; one has a null name and one comes twice."""
    quote = "id string, name string, symbol string, anomesdia string, current_price double"
    rows = [(f"coin{n}", f"Coin {n}", "c", f"202501{day:02d}", float(n)) for n in range(40) for day in range(10, 15)]
    rows += [("coin0", None, "c", "20250110", 5.0), rows[0]]
    landing, gold = str(tmp_path / "landing"), str(tmp_path / "gold")
    spark.createDataFrame(rows, quote).write.parquet(landing)
    jobs.drain(jobs.upsert_stream(jobs.gold_statistics(spark.readStream.schema(quote).parquet(landing)), gold,
                                  ["id", "name", "symbol", "anomesdia"], str(tmp_path / "checkpoint")))
    written = spark.read.parquet(gold)
    assert len(written.inputFiles()) == 5
    counts = {(r.id, r.name, r.anomesdia): r.records_count for r in written.collect()}
    assert len(counts) == 201 and counts["coin0", "Coin 0", "20250110"] == 2 and counts["coin0", None, "20250110"] == 1
