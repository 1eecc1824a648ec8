"""Forecast and anomaly views against brute-force computations in pandas."""

import math

import numpy as np

from quotelake.operators import forecast
from tests.conftest import duck


def gold_daily(con):
    df = con.execute("""
        SELECT id, anomesdia, avg_price_usd, records_count, last_updated, name, symbol
        FROM gold_history""").df()
    df = df.sort_values("last_updated").groupby(["id", "name", "symbol", "anomesdia"]).agg(
        avg=("avg_price_usd", "last"), n=("records_count", "first")).reset_index()
    df = df[~df["avg"].isna()]
    daily = df.groupby(["id", "anomesdia"]).apply(
        lambda g: (g["avg"] * g["n"]).sum() / g["n"].sum(), include_groups=False).rename("price")
    return daily.reset_index()


def test_forecast_matches_brute_force(spark, tables_dir):
    con = duck(tables_dir)
    daily = gold_daily(con)
    daily = daily[daily["price"] > 0].copy()
    daily["x"] = [(np.datetime64(f"{d[:4]}-{d[4:6]}-{d[6:]}") - np.datetime64("1970-01-01")).astype(int)
                  for d in daily["anomesdia"]]
    got = {r.id: r for r in forecast.run_price_forecast_next_day(spark, tables_dir).collect()}
    assert set(got) == set(daily["id"])
    for coin, g in daily.groupby("id"):
        last = g["x"].max()
        window = g[g["x"] >= last - 29]
        row = got[coin]
        assert row.points == len(window)
        if len(window) >= 3 and window["x"].nunique() > 1:
            b, a = np.polyfit(window["x"].astype(float), np.log(window["price"]), 1)
            want = math.exp(a + b * (last + 1))
            assert row.method == "log_linear"
            assert math.isclose(row.forecast_price, want, rel_tol=1e-5)
        else:
            assert row.method == "last_price"


def test_alerts_are_well_formed(spark, tables_dir):
    alerts = forecast.run_price_anomaly_alerts(spark, tables_dir).collect()
    kinds = {a.kind for a in alerts}
    assert kinds <= {"price_jump", "quote_count", "invalid_price"}
    for a in alerts:
        if a.kind == "price_jump":
            assert abs(a.score) > forecast.RETURN_Z_LIMIT
        if a.kind == "quote_count":
            assert a.score > forecast.COUNT_RATIO_LIMIT or a.score < 1 / forecast.COUNT_RATIO_LIMIT
    bad = duck(tables_dir).execute("""
        SELECT count(DISTINCT (id, anomesdia)) FROM silver_quotes
        WHERE current_price::VARCHAR IN ('nan', '-nan') OR current_price <= 0""").fetchone()[0]
    assert sum(a.kind == "invalid_price" for a in alerts) == bad
