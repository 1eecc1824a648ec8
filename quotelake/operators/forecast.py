"""Forecasting and anomaly views built on the daily price series.

Both use only windowed built-in aggregates over at most one row per coin and
day, so they scale with the number of coin-days, not with raw quotes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotelake.functions.columns import day_date, nan_free_price
from quotelake.operators.quotes import daily_prices, with_coin_id
from quotelake.plans.history import repair_gold_history
from quotelake.sources.tables import DAY, read_table

# Days of history behind each forecast and each anomaly baseline.
FORECAST_LOOKBACK_DAYS = 30
BASELINE_DAYS = 30
# Thresholds: a day return this many standard deviations from the baseline,
# or a quote count this many times above (or below) the baseline mean.
RETURN_Z_LIMIT = 4.0
COUNT_RATIO_LIMIT = 5.0
MIN_BASELINE_POINTS = 7


def gold_daily_prices(gold: DataFrame) -> DataFrame:
    """One price per coin and day from gold: the latest run of each key, then
    the count-weighted mean over the day's name and symbol spellings."""
    latest = repair_gold_history(gold).where(~F.isnan("avg_price_usd"))
    return (latest.groupBy("id", DAY)
            .agg((F.sum(F.col("avg_price_usd") * F.col("records_count"))
                  / F.sum("records_count")).alias("price"))
            .withColumn("dn", F.unix_date(day_date(DAY))))


def price_forecast_next_day(gold: DataFrame, silver: DataFrame,
                            lookback: int = FORECAST_LOOKBACK_DAYS) -> DataFrame:
    """Next-day price per coin from a log-linear fit over its last ``lookback``
    calendar days of gold prices; with fewer than three positive points the
    forecast is the last price (a naive forecast).  The silver series gives
    the last observed price of the coin's latest day."""
    daily = gold_daily_prices(gold).where(F.col("price") > 0).withColumn("y", F.log("price"))
    w = Window.partitionBy("id").orderBy("dn").rangeBetween(-(lookback - 1), 0)
    fitted = daily.select(
        "id", DAY, "dn", "price",
        F.count(F.lit(1)).over(w).alias("points"),
        F.regr_slope("y", F.col("dn").cast("double")).over(w).alias("b"),
        F.regr_intercept("y", F.col("dn").cast("double")).over(w).alias("a"))
    last = Window.partitionBy("id").orderBy(F.col("dn").desc())
    latest = fitted.withColumn("_r", F.row_number().over(last)).where(F.col("_r") == 1)
    observed = daily_prices(silver).select("id", DAY, F.col("price").alias("observed_price"))
    latest = latest.join(observed, ["id", DAY], "left")
    base = F.coalesce(F.col("observed_price"), F.col("price"))
    trend = F.exp(F.col("a") + F.col("b") * (F.col("dn") + 1))
    use_trend = (F.col("points") >= 3) & F.col("b").isNotNull()
    return latest.select(
        "id", F.col(DAY).alias("last_day"), base.alias("last_price"),
        F.date_add(day_date(DAY), 1).alias("forecast_day"),
        F.when(use_trend, trend).otherwise(base).alias("forecast_price"),
        F.col("points").cast("bigint").alias("points"),
        F.when(use_trend, F.col("b")).alias("slope_per_day"),
        F.when(use_trend, F.lit("log_linear")).otherwise(F.lit("last_price")).alias("method"))


def price_anomaly_alerts(silver: DataFrame, staging: DataFrame,
                         baseline_days: int = BASELINE_DAYS) -> DataFrame:
    """Coin-days that behave abnormally, one row per alert:

    * ``price_jump``: the day's log return is more than ``RETURN_Z_LIMIT``
      standard deviations from the coin's returns over the previous
      ``baseline_days`` calendar days;
    * ``quote_count``: the day's distinct staging quotes are more than
      ``COUNT_RATIO_LIMIT`` times above or below the coin's mean over the
      previous ``baseline_days`` days;
    * ``invalid_price``: silver holds a NaN, zero or negative price that day.

    Baselines need ``MIN_BASELINE_POINTS`` earlier days.
    """
    daily = daily_prices(silver).withColumn("dn", F.unix_date("day"))
    prev = Window.partitionBy("id").orderBy("dn")
    daily = daily.withColumn("r", F.when((F.col("price") > 0) & (F.lag("price").over(prev) > 0),
                                         F.log(F.col("price") / F.lag("price").over(prev))))
    hist = Window.partitionBy("id").orderBy("dn").rangeBetween(-baseline_days, -1)
    returns = daily.select("id", DAY, "r", F.avg("r").over(hist).alias("mu"),
                           F.stddev_samp("r").over(hist).alias("sd"),
                           F.count("r").over(hist).alias("n"))
    z = (F.col("r") - F.col("mu")) / F.col("sd")
    jumps = (returns.where((F.col("n") >= MIN_BASELINE_POINTS) & (F.col("sd") > 0)
                           & (F.abs(z) > RETURN_Z_LIMIT))
             .select("id", DAY, F.lit("price_jump").alias("kind"), F.col("r").alias("value"),
                     F.col("mu").alias("baseline"), z.alias("score")))

    quotes = (with_coin_id(staging.where(F.col("id").isNotNull()))
              .select("id", DAY, "seq").distinct()
              .groupBy("id", DAY).agg(F.count(F.lit(1)).cast("double").alias("q"))
              .withColumn("dn", F.unix_date(day_date(DAY))))
    counts = quotes.select("id", DAY, "q", F.avg("q").over(hist).alias("m"),
                           F.count("q").over(hist).alias("n"))
    ratio = F.col("q") / F.col("m")
    count_alerts = (counts.where((F.col("n") >= MIN_BASELINE_POINTS)
                                 & ((ratio > COUNT_RATIO_LIMIT) | (ratio < 1 / COUNT_RATIO_LIMIT)))
                    .select("id", DAY, F.lit("quote_count").alias("kind"), F.col("q").alias("value"),
                            F.col("m").alias("baseline"), ratio.alias("score")))

    bad = (silver.where(F.isnan("current_price") | (nan_free_price("current_price") <= 0))
           .groupBy("id", DAY).agg(F.countDistinct("seq").cast("double").alias("value"))
           .select("id", DAY, F.lit("invalid_price").alias("kind"), "value",
                   F.lit(None).cast("double").alias("baseline"),
                   F.lit(None).cast("double").alias("score")))
    return jumps.unionByName(count_alerts).unionByName(bad)


def run_price_forecast_next_day(spark: SparkSession, base_dir: str) -> DataFrame:
    return price_forecast_next_day(read_table(spark, base_dir, "gold_history"),
                                   read_table(spark, base_dir, "silver_quotes"))


def run_price_anomaly_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    return price_anomaly_alerts(read_table(spark, base_dir, "silver_quotes"),
                                read_table(spark, base_dir, "staging_quotes"))
