"""Versioned day stores: atomic changes, earlier versions, withdrawal, compaction.

Rows are made up for the tests unless they come from the test tables.
"""

from __future__ import annotations

import os

import pytest

from quotelake.plans import catalog, compaction, releases, releases_sql, withdrawal
from quotelake.plans.layers import daily_price_summary
from quotelake.plans.versions import DayStore, changes
from quotelake.session import new_run_dir
from quotelake.sources.tables import STAGING_SCHEMA, read_table
from tests.conftest import assert_same_rows, duck


@pytest.fixture
def store(spark):
    return DayStore(spark, new_run_dir(spark, "store"))


def table(spark, rows, schema="id string, price double, anomesdia string"):
    return spark.createDataFrame(rows, schema)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_days_are_replaced_and_earlier_versions_stay(spark, store):
    assert store.latest() == 0 and store.days() == []
    first = [("a", 1.0, "20250101"), ("b", 2.0, "20250102"), ("c", 3.0, None)]
    store.write(table(spark, first))
    second = store.write(table(spark, [("a", 9.0, "20250101")]), days=["20250101", "20250102"])
    assert rows(store.read()) == [("a", 9.0, "20250101"), ("c", 3.0, None)]
    assert rows(store.read(version=1)) == sorted(first, key=repr)
    assert store.days() == [None, "20250101"] and second == 2
    assert rows(store.read(["20250102"])) == [] and store.read(["20250102"]).columns == ["id", "price", "anomesdia"]
    store.write(table(spark, [("a", 9.0, "20250101")]), append=True)
    assert rows(store.read(["20250101"])) == [("a", 9.0, "20250101")] * 2


def test_a_stopped_write_leaves_no_trace(spark, store, monkeypatch):
    store.write(table(spark, [("a", 1.0, "20250101")]))
    held = store.read()

    def stop(*_):
        raise KeyboardInterrupt

    monkeypatch.setattr(DayStore, "_enter", stop)
    with pytest.raises(KeyboardInterrupt):
        store.write(table(spark, [("a", 2.0, "20250101")]))
    assert rows(store.read()) == rows(held) == [("a", 1.0, "20250101")]


def test_files_of_different_types_are_read_together(spark, store):
    store.write(table(spark, [(1, (5,), "20250101")], "price long, roi struct<times: long>, anomesdia string"))
    store.write(table(spark, [(1.5, (2.5, "x"), "20250102", [None, 2])],
                      "price double, roi struct<times: double, currency: string>, anomesdia string, line array<int>"))
    found = {r.anomesdia: (r.price, r.roi.times, r.roi.currency, r.line) for r in store.read().collect()}
    assert found == {"20250101": (1.0, 5.0, None, None), "20250102": (1.5, 2.5, "x", [None, 2])}
    assert dict(store.read().dtypes)["roi"] == "struct<times:double,currency:string>"


def test_published_days_follow_the_newest_version(spark, store):
    columns = [("id", "STRING"), ("price", "DOUBLE")]
    name = "shop.prices"
    store.write(table(spark, [("a", 1.0, "20250101"), ("b", 2.0, "20250102")]))
    store.publish(name, columns)
    store.write(table(spark, [("a", 3.0, "20250101"), ("n", 4.0, "20250103")]), days=["20250102"])
    store.write(table(spark, [("m", 5.0, "20250103")]), append=True)
    store.publish(name, columns)
    assert rows(spark.table(name)) == rows(store.read()) == [
        ("a", 3.0, "20250101"), ("m", 5.0, "20250103"), ("n", 4.0, "20250103")]
    assert catalog.registered_days(spark, name) == ["20250101", "20250103"]


def test_changes_lead_to_the_newest_version(spark, store):
    nan = float("nan")
    for day_rows in ([("a", 1.0), ("b", nan), ("c", 3.0)], [("b", nan), ("c", 4.0)], [("a", 5.0), ("c", 4.0)]):
        store.write(table(spark, [(*r, "20250101") for r in day_rows]))
    store.write(table(spark, []), days=["20250101"])
    events = [(r.change, r.id, r.price) for r in changes(store, ["id"], ["price"]).orderBy("run_at", "id").collect()]
    assert repr(events) == repr([
        ("insert", "a", 1.0), ("insert", "b", nan), ("insert", "c", 3.0), ("delete", "a", None), ("update", "c", 4.0),
        ("insert", "a", 5.0), ("delete", "b", None), ("delete", "a", None), ("delete", "c", None)])


def test_gold_by_run_matches_reference_sql(spark, tables_dir):
    con = duck(tables_dir)
    as_of = releases.run_gold_as_of_run(spark, tables_dir)
    feed = releases.run_gold_change_feed(spark, tables_dir)
    assert_same_rows(as_of, con, releases_sql.GOLD_AS_OF_RUN_SQL)
    assert_same_rows(feed, con, releases_sql.GOLD_CHANGE_FEED_SQL)


def test_withdrawal_matches_reference_sql(spark, tables_dir):
    gold = withdrawal.run_withdraw_faulty_fetches(spark, tables_dir)
    assert_same_rows(gold, duck(tables_dir), releases_sql.WITHDRAW_FAULTY_FETCHES_SQL, ignore=["last_updated"])


def test_withdrawal_equals_a_build_without_the_rows(spark, small_dir):
    lake = withdrawal.VersionedLake(spark, new_run_dir(spark, "lake"))
    staging = read_table(spark, small_dir, "staging_quotes")
    only = staging.schema.fieldNames()
    lone = spark.createDataFrame([(1, "2025-06-03", "20990101", "x", "x", "x", 1.0)],
                                 "seq long, t string, anomesdia string, id string, symbol string, name string, current_price double")
    lone = lone.selectExpr("*", "CAST(t AS timestamp) AS fetched_at").drop("t")
    lake.layer("staging").write(staging.unionByName(lone, allowMissingColumns=True).select(only))
    lake.catch_up()
    faulty = withdrawal.fetched_between("2025-06-01T00:00:00Z", "2025-07-01T00:00:00Z")
    before = {r.anomesdia: r.parts for r in lake.layer("gold").state().collect()}
    days = withdrawal.withdraw(lake, faulty)
    gold = lake.layer("gold")
    want = daily_price_summary(staging.where(~faulty)).drop("last_updated")
    assert rows(gold.read().select(want.columns)) == rows(want) == rows(spark.table(catalog.GOLD_TABLE).select(want.columns))
    assert {r.anomesdia for r in gold.state().collect() if r.parts != before[r.anomesdia]} == set(days)
    for layer in ("staging", "bronze", "silver", "gold"):
        assert "20990101" not in lake.layer(layer).days()
    versions = [lake.layer(layer).latest() for layer in ("staging", "bronze", "silver", "gold")]
    assert withdrawal.withdraw(lake, faulty) == []
    assert versions == [lake.layer(layer).latest() for layer in ("staging", "bronze", "silver", "gold")]


def test_a_stopped_run_goes_on_where_it_was(spark, monkeypatch):
    lake = withdrawal.VersionedLake(spark, new_run_dir(spark, "lake"))
    staging = spark.createDataFrame([], STAGING_SCHEMA).unionByName(
        spark.sql("SELECT 1L AS seq, '20250101' AS anomesdia, 'a' AS id, 'a' AS symbol, 'A' AS name, 1D AS current_price"),
        allowMissingColumns=True)
    lake.layer("staging").write(staging)
    with monkeypatch.context() as m:
        m.setattr(withdrawal, "to_silver", None)
        with pytest.raises(TypeError):
            lake.catch_up()
    lake.catch_up()
    assert [lake.layer(layer).latest() for layer in ("bronze", "silver", "gold")] == [1, 1, 1]
    assert lake.layer("gold").read().count() == 1


def test_compaction_keeps_rows_and_settles(spark, store):
    nan = float("nan")
    parts = [[(str(i), [nan, None, 1.0 * i], day) for i in range(200) for day in ("20250101", None)] for _ in range(3)]
    for part in parts:
        store.write(table(spark, part, "id string, line array<double>, anomesdia string").coalesce(1), append=True, arranged=True)
    store.write(table(spark, [("x", None, "20250102")], "id string, line array<double>, anomesdia string"))
    before, one = rows(store.read()), {r.anomesdia: r.bytes for r in compaction.file_sizes(store).collect()}
    assert set(compaction.compact(store, one["20250101"])) == {"20250101", None}
    assert repr(rows(store.read())) == repr(before)  # NaN included
    assert {r.anomesdia: r.files for r in compaction.file_sizes(store).collect()} == {"20250101": 1, None: 1, "20250102": 1}
    latest = store.latest()
    assert compaction.compact(store, one["20250101"]) == [] and store.latest() == latest


def test_compaction_stops_at_the_target(spark, store):
    rng = [(os.urandom(40).hex(), float(i), "20250101") for i in range(6000)]
    store.write(table(spark, rng).repartition(12), arranged=True)
    (size,) = compaction.file_sizes(store).collect()
    target = size.bytes // 3
    compaction.compact(store, target)
    lengths = sorted(r.length for r in compaction.data_files(store).collect())
    assert 3 <= len(lengths) <= 4 and sum(lengths[:2]) > target
    assert store.read().count() == 6000


def test_compaction_refuses_other_rows(spark, store):
    store.write(table(spark, [("a", 1.0, "20250101")]))
    with pytest.raises(RuntimeError):
        store.write(table(spark, [("a", 2.0, "20250101")]), same_rows=True)
    assert store.latest() == 1
