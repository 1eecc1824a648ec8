"""Price reports by month, quarter and year from stored daily statistics."""

from __future__ import annotations

from collections.abc import Iterable
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.operators.quotes import one_per_quote, priced_quotes, with_coin_id
from quotelake.plans.versions import DayStore
from quotelake.session import new_run_dir
from quotelake.sources.tables import DAY, read_table


def add_days(daily: DayStore, staging: DataFrame, days: Iterable[str]) -> None:
    """Store per coin the number, sum and extremes of the prices that landed on
    ``days``.  Only those days are read; adding one again replaces it."""
    days = list(days)
    quotes = with_coin_id(priced_quotes(staging.where(F.col(DAY).isin(days))))
    price = F.col("current_price")
    stats = one_per_quote(quotes, ["id", DAY], ["current_price"]).groupBy("id", DAY).agg(
        F.count("*").alias("quotes"), F.sum(price).alias("total"), F.min(price).alias("low"), F.max(price).alias("high"))
    daily.write(stats, days)


def price_report(daily: DayStore) -> DataFrame:
    """Days, quotes, mean and extremes per coin and month, quarter and year.

    The stored sums add up to the same as all quotes together, so the report reads
    one row per coin and day.
    """
    year, month = F.substring(DAY, 1, 4), F.substring(DAY, 5, 2)
    quarter = F.ceil(month.cast("int") / 3).cast("string")
    periods = F.array(year, F.concat(year, F.lit("-Q"), quarter), F.concat(year, F.lit("-"), month))
    return daily.read().select("*", F.explode(periods).alias("period")).groupBy("id", "period").agg(
        F.count("*").alias("days"), F.sum("quotes").alias("records_count"),
        (F.sum("total") / F.sum("quotes")).alias("avg_price_usd"),
        F.min("low").alias("min_price_usd"), F.max("high").alias("max_price_usd"))


def run_price_report_by_period(spark: SparkSession, base_dir: str) -> DataFrame:
    """The report after the landing days came in month by month."""
    staging = read_table(spark, base_dir, "staging_quotes")
    daily = DayStore(spark, f"{new_run_dir(spark, 'periods')}/daily")
    days = sorted(r[0] for r in staging.select(DAY).distinct().collect())
    for _, month in groupby(days, key=lambda day: day[:6]):
        add_days(daily, staging, month)
    return price_report(daily)
