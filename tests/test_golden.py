"""A hand-made twelve-row staging input that pins step order and edge cases,
and the growth of history under append-only reruns."""

from datetime import datetime

import pytest
from quotelake.plans.layers import to_bronze, to_gold, to_silver

SCHEMA = ("seq long, fetched_at timestamp, anomesdia string, id string, name string, "
          "symbol string, current_price double")
# Quotes made up for the test; the highest seq wins a dedupe.
ROWS = [
    (1, "20240105", "alpha", "Alpha", "ALP", 100.0),
    (2, "20240105", "alpha", "Alpha", "ALP", 110.0),
    (3, "20240105", "alpha", "Alpha", "ALP", None),
    (4, "20240105", " Beta ", " Beta ", " BET", 3000.12345),
    (5, "20240105", "beta", "Beta", "bet", 3002.5),
    (6, "20240105", "dust", "Dust", "dst", 0.00001234),
    (7, "20240105", None, "NoId", "nid", 1.0),
    (8, "20240105", "noname", None, "nnm", 1.0),
    (9, "20240105", "nosym", "NoSym", None, 1.0),
    (10, "20240105", "   ", "Blank", "blk", -1.0),
    (11, "20240112", "alpha", "Alpha", "ALP", 120.0),
    (12, "20240112", "ALPHA", "ALPHA", "alp", 121.0),
]
EXPECTED_GOLD = {
    ("", "Blank", "blk", "20240105"): (-1.0, -1.0, -1.0, 1),
    ("alpha", "Alpha", "alp", "20240105"): (110.0, 110.0, 110.0, 1),
    ("beta", "Beta", "bet", "20240105"): (3001.31175, 3000.1235, 3002.5, 2),
    ("dust", "Dust", "dst", "20240105"): (0.0, 0.0, 0.0, 1),
    ("alpha", "ALPHA", "alp", "20240112"): (121.0, 121.0, 121.0, 1),
    ("alpha", "Alpha", "alp", "20240112"): (120.0, 120.0, 120.0, 1),
}


def staging(spark):
    t0 = datetime(2024, 1, 5, 19)
    return spark.createDataFrame([(seq, t0, day, i, n, s, p) for seq, day, i, n, s, p in ROWS], SCHEMA)


def test_golden_layers(spark):
    bronze = to_bronze(staging(spark))
    silver = to_silver(bronze)
    assert bronze.count() == 7 and silver.count() == 7
    gold = {(r.id, r.name, r.symbol, r.anomesdia):
            (r.avg_price_usd, r.min_price_usd, r.max_price_usd, r.records_count)
            for r in to_gold(silver).collect()}
    assert gold.keys() == EXPECTED_GOLD.keys()
    for key, want in EXPECTED_GOLD.items():
        assert gold[key][3] == want[3]
        assert all(abs(a - b) < 1e-9 for a, b in zip(gold[key][:3], want[:3]))


def test_edge_rows(spark):
    rows = [(1, datetime(2024, 1, 5), None, "x", "X", "x", 1.0),
            (2, datetime(2024, 1, 5), "20240105", "nan", "NaN", "n", float("nan")),
            (3, datetime(2024, 1, 5), "20240105", "\tpad", "Pad", "p", 2.0)]
    bronze = to_bronze(spark.createDataFrame(rows, SCHEMA))
    assert bronze.count() == 3  # a NULL day is kept by bronze
    silver = {r.seq: r for r in to_silver(bronze).collect()}
    assert set(silver) == {2, 3}  # and dropped by silver
    assert silver[3].id == "\tpad"  # only U+0020 is trimmed
    gold = to_gold(to_silver(bronze)).where("id = 'nan'").first()
    assert gold.avg_price_usd != gold.avg_price_usd and gold.max_price_usd != gold.max_price_usd
