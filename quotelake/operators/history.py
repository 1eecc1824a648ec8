"""Views of the market over time: who enters and leaves the top list, a linked
price index, hourly prices from sparklines, and how far forecasts would have missed.

Quotes are reduced to one row per coin and day (or hour) by partial aggregates
first.  Windows over all days hold one row per calendar day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from quotelake.functions.columns import coin_id, day_date
from quotelake.operators.quotes import latest_per_coin_day, one_per_quote, priced_quotes, valid_quotes, with_coin_id
from quotelake.sources.tables import DAY, read_table


def by_day() -> WindowSpec:
    return Window.orderBy(DAY)


def by_coin() -> WindowSpec:
    return Window.partitionBy("id").orderBy(DAY)


def coin_listing_changes(staging: DataFrame, size: int = 150) -> DataFrame:
    """Coins that enter or leave the ``size`` largest by market capitalisation
    from one daily list to the next (ties by id)."""
    daily = latest_per_coin_day(with_coin_id(valid_quotes(staging, ["market_cap", DAY]))).select("id", DAY, "market_cap")
    place = F.row_number().over(Window.partitionBy(DAY).orderBy(F.desc("market_cap"), "id"))
    listed = daily.withColumn("place", place).where(F.col("place") <= size)
    days = listed.select(DAY).distinct().select(
        DAY, F.lag(DAY).over(by_day()).alias("earlier"), F.lead(DAY).over(by_day()).alias("later"))
    # A place counts on its own day, and as the previous one on the day after.
    none = F.lit(None).cast("int")
    sides = F.array(
        F.struct(F.col(DAY), F.col("earlier").alias("prev_anomesdia"), F.col("place").alias("rank"), none.alias("prev_rank")),
        F.struct(F.col("later").alias(DAY), F.col(DAY).alias("prev_anomesdia"), none.alias("rank"), F.col("place").alias("prev_rank")))
    both = (listed.join(days, DAY).select("id", F.inline(sides))
            .where(F.col(DAY).isNotNull() & F.col("prev_anomesdia").isNotNull())
            .groupBy(DAY, "id", "prev_anomesdia").agg(F.max("rank").alias("rank"), F.max("prev_rank").alias("prev_rank")))
    return both.where(F.col("rank").isNull() | F.col("prev_rank").isNull()).select(
        DAY, "id", "prev_anomesdia", F.when(F.col("rank").isNull(), "left").otherwise("entered").alias("change"),
        "rank", "prev_rank")


def market_index_per_day(staging: DataFrame, start: float = 1000.0) -> DataFrame:
    """A price index weighted by the previous day's market capitalisation.

    Only coins present on both days move it, so joining and leaving do not.
    """
    quotes = with_coin_id(priced_quotes(staging)).where(
        (F.col("current_price") > 0) & (F.col("market_cap") > 0) & (F.col("id") != "") & F.col(DAY).isNotNull())
    daily = latest_per_coin_day(quotes).select(
        "id", DAY, F.col("current_price").alias("price"), F.col("market_cap").cast("double").alias("cap"))
    days = daily.select(DAY).distinct().withColumn("previous", F.lag(DAY).over(by_day()))
    moves = daily.select(DAY, F.lag(DAY).over(by_coin()).alias("previous"), F.lag("cap").over(by_coin()).alias("weight"),
                         (F.col("price") / F.lag("price").over(by_coin())).alias("move"))
    factors = moves.join(days, [DAY, "previous"]).groupBy(DAY).agg(
        F.count(F.lit(1)).alias("coins"),
        (F.sum(F.col("weight") * F.col("move")) / F.sum("weight")).alias("factor"))
    linked = F.sum(F.log(F.coalesce("factor", F.lit(1.0)))).over(by_day())
    return days.join(factors, DAY, "left").select(
        DAY, F.coalesce("coins", F.lit(0)).cast("long").alias("coins"), (start * F.exp(linked)).alias("index_value"))


def hourly_history_from_sparklines(staging: DataFrame) -> DataFrame:
    """Hourly prices per coin from the sparklines sent with each fetch.

    The last point of a sparkline belongs to the hour of its fetch.  Where
    several sparklines price an hour, the latest fetch wins (ties by seq).
    """
    points = (staging.where(F.col("id").isNotNull() & F.col("sparkline.price").isNotNull())
              .select(coin_id("id").alias("id"), "fetched_at", "seq", F.size("sparkline.price").alias("n"),
                      F.posexplode("sparkline.price").alias("i", "price"))
              .where(F.col("price").isNotNull() & ~F.isnan("price")))
    fetched = F.floor(F.unix_seconds("fetched_at") / 3600)
    hour = F.timestamp_seconds((fetched - F.col("n") + 1 + F.col("i")) * 3600)
    newest = F.max(F.struct("fetched_at", "seq", "price")).alias("newest")
    return points.groupBy("id", hour.alias("hour")).agg(newest).select("id", "hour", "newest.price", "newest.fetched_at")


def next_day_forecast_backtest(staging: DataFrame) -> DataFrame:
    """Typical miss of next-day forecasts per coin, as a factor: a least-squares
    line through the logarithms of all earlier daily prices, against repeating
    the last price."""
    quotes = with_coin_id(priced_quotes(staging)).where((F.col("current_price") > 0) & F.col(DAY).isNotNull())
    daily = one_per_quote(quotes, ["id", DAY], ["current_price"]).groupBy("id", DAY).agg(
        F.log(F.avg("current_price")).alias("y"))
    daily = daily.withColumn("x", F.datediff(day_date(DAY), F.lit("2020-01-01")).cast("double"))
    earlier = by_coin().rowsBetween(Window.unboundedPreceding, -1)
    line = F.regr_intercept("y", "x").over(earlier) + F.regr_slope("y", "x").over(earlier) * F.col("x")
    misses = daily.select("id", F.abs(line - F.col("y")).alias("trend"),
                          F.abs(F.lag("y").over(by_coin()) - F.col("y")).alias("naive"),
                          (F.col("x") - F.lag("x").over(by_coin())).alias("gap"), F.count("y").over(earlier).alias("known"))
    return misses.where((F.col("gap") == 1) & (F.col("known") >= 2)).groupBy("id").agg(
        F.count(F.lit(1)).alias("forecasts"), F.exp(F.avg("trend")).alias("trend_factor"),
        F.exp(F.avg("naive")).alias("naive_factor"))


def run_coin_listing_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    return coin_listing_changes(read_table(spark, base_dir, "staging_quotes"))


def run_market_index_per_day(spark: SparkSession, base_dir: str) -> DataFrame:
    return market_index_per_day(read_table(spark, base_dir, "staging_quotes"))


def run_hourly_history_from_sparklines(spark: SparkSession, base_dir: str) -> DataFrame:
    return hourly_history_from_sparklines(read_table(spark, base_dir, "staging_quotes"))


def run_next_day_forecast_backtest(spark: SparkSession, base_dir: str) -> DataFrame:
    return next_day_forecast_backtest(read_table(spark, base_dir, "staging_quotes"))
