"""The page source, store listings and the named scalar operators."""

import json

from pyspark.sql import functions as F

from quotelake.operators.clean import normalize_keys, round_prices, trim_labels, with_day_key
from quotelake.sources.listing import discover_partitions, listing_from_store
from quotelake.sources.responses import gate_responses
from quotelake.sources.snapshot_source import snapshot_source


def test_replayed_pages_read_in_parallel(spark, tmp_path):
    # Pages made up for the test: two good pages and a rate-limited one.
    pages = {1: (200, '[{"id":"alpha","name":"Alpha","symbol":"alp","current_price":1.5}]'),
             2: (200, "[]"), 3: (429, '{"error":"rate limited"}')}
    for page, (status, body) in pages.items():
        (tmp_path / f"page-{page}.json").write_text(json.dumps(
            {"status": status, "fetched_at": "2024-01-05T19:00:00Z", "body": body}))
    df = snapshot_source(spark, pages=3, replay_dir=str(tmp_path))
    assert df.rdd.getNumPartitions() == 3
    gated = gate_responses(df.withColumn("response_id", F.col("page").cast("long")))
    got = {r.response_id: (r.accepted, r.reason) for r in gated.collect()}
    assert got == {1: (True, None), 2: (True, None), 3: (False, "status")}


def test_listing_from_a_written_store(spark, tmp_path):
    root = str(tmp_path / "silver")
    spark.range(4).selectExpr("id", "if(id < 2, '20240105', '20240112') as anomesdia") \
        .write.partitionBy("anomesdia").parquet(root)
    listing = listing_from_store(spark, str(tmp_path), "lake")
    days = sorted((r.layer, r.anomesdia) for r in discover_partitions(listing).collect())
    assert days == [("silver", "20240105"), ("silver", "20240112")]


def test_named_scalar_operators(spark):
    # Values made up for the test: padded, tab-led and mixed-case spellings.
    df = spark.createDataFrame([(" AbC ", "\tX", " Name ", 0.00015, -0.00015)],
                               "id string, symbol string, name string, current_price double, other double")
    row = round_prices(trim_labels(normalize_keys(df)), ["current_price", "other"]).first()
    assert (row.id, row.symbol, row.name) == ("abc", "\tx", "Name")
    assert (row.current_price, row.other) == (0.0002, -0.0002)
    day = with_day_key(df, "2024-01-05 23:59:59").first().anomesdia
    assert day == "20240105"
