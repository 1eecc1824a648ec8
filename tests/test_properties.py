"""Properties of the layer transforms over generated quote rows."""

from datetime import datetime, timedelta

from hypothesis import given, settings
from hypothesis import strategies as st

from quotelake.operators.clean import normalize_quotes
from quotelake.plans.layers import to_bronze, to_gold, to_silver

SCHEMA = ("seq long, fetched_at timestamp, anomesdia string, id string, symbol string, "
          "name string, current_price double")
# Spellings made up for the test, with padding, case, tabs and blanks.
IDS = st.sampled_from(["alpha", " Alpha ", "ALPHA", "\talpha", "", "   ", "beta", None])
NAMES = st.sampled_from(["Alpha", " Alpha", "alpha", "Beta", None])
PRICES = st.one_of(st.none(), st.just(float("nan")), st.floats(-1e6, 1e6, allow_nan=False),
                   st.sampled_from([0.00015, -0.00015, 3000.12345, 0.0]))
ROWS = st.lists(st.tuples(st.integers(0, 30), st.integers(0, 3), st.sampled_from(["20240105", "20240106"]),
                          IDS, NAMES, st.sampled_from(["alp", " ALP", None]), PRICES),
                max_size=40)


def frame(spark, rows):
    base = datetime(2024, 1, 5, 12)
    data = [(seq, base + timedelta(minutes=m), day, i, sym, name, p)
            for seq, m, day, i, name, sym, p in rows]
    return spark.createDataFrame(data, SCHEMA)


@settings(max_examples=15, deadline=None)
@given(ROWS)
def test_layer_invariants(spark, rows):
    staging = frame(spark, rows)
    bronze = to_bronze(staging, at="2024-02-01 00:00:00")
    b = bronze.collect()
    keys = [(r.id, r.anomesdia) for r in b]
    assert len(keys) == len(set(keys))
    source = {repr(tuple(r)) for r in staging.collect()}
    assert all(repr(tuple(r)[:7]) in source for r in b)
    silver = to_silver(bronze, at="2024-02-01 00:00:00")
    once = [tuple(r) for r in normalize_quotes(silver).collect()]
    assert sorted(map(repr, once)) == sorted(map(repr, (tuple(r) for r in silver.collect())))
    gold = to_gold(silver).collect()
    assert sum(r.records_count for r in gold) == silver.count()
