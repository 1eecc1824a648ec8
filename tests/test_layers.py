"""Layer builds, repairs, merges and published views against reference SQL.

Run-time stamps (``data_processamento``, ``last_updated`` of a run) depend on
the clock and are left out of the comparisons; their properties are checked
separately.
"""

import pytest
from quotelake.plans import catalog, history, history_sql as sql, layers, publish


def test_one_stamp_per_run(spark, small_dir):
    gold = layers.run_gold_refresh(spark, small_dir)
    assert gold.select("last_updated").distinct().count() == 1
    bronze = layers.run_bronze_refresh(spark, small_dir)
    assert bronze.select("data_processamento").distinct().count() == 1


def test_published_tables_declare_their_types(spark, small_dir):
    publish.run_published_aggregates_view(spark, small_dir)
    types = dict(spark.table("gold.coin_aggregates").dtypes)
    assert types["records_count"] == "bigint" and types["anomesdia"] == "string"
    publish.run_published_coins_view(spark, small_dir)
    assert list(spark.table("silver.coins").columns) == [
        "id", "name", "symbol", "current_price", "last_updated", "anomesdia"]


def _landed_sql():
    from quotelake.sources.responses_sql import INGEST_SNAPSHOTS_SQL
    # New rows rank after every staging seq, by response id then position.
    return f"""
      SELECT i.* EXCLUDE (response_id, pos, page),
             (SELECT max(seq) FROM staging_quotes)
               + row_number() OVER (ORDER BY response_id, pos) AS seq
      FROM ({INGEST_SNAPSHOTS_SQL}) i"""


def test_a_new_table_gets_all_days_without_reading_the_written_ones(spark, tmp_path):
    """The quotes are made up for the test, and so is the damaged file of the day just
    written, which can't be read.  A null day and a day without rows are not registered."""
    root = tmp_path / "silver"
    quote = "id string, name string, symbol string, current_price double, anomesdia string"
    quotes = spark.createDataFrame([("a", "A", "a", 1.0, day) for day in ("20250101", "00250102", None)], quote)
    quotes.write.partitionBy("anomesdia").parquet(str(root))
    quotes.limit(0).drop("anomesdia").write.parquet(str(root / "anomesdia=20250103"))
    (root / "anomesdia=20250104").mkdir()
    (root / "anomesdia=20250104" / "part-0.parquet").write_text("damaged")
    spark.sql(f"DROP TABLE IF EXISTS {catalog.SILVER_TABLE}")
    layers.publish_layer(spark, catalog.SILVER_TABLE, str(root), catalog.SILVER_COLUMNS, days=["20250104"])
    assert catalog.registered_days(spark, catalog.SILVER_TABLE) == ["00250102", "20250101", "20250104"]
