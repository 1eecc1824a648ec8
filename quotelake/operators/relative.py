"""Prices in units of a lead coin, and features for return forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotelake.functions.columns import day_date
from quotelake.operators.quotes import priced_quotes, with_coin_id
from quotelake.sources.tables import DAY, read_table


def usable_quotes(staging: DataFrame) -> DataFrame:
    """Valid quotes with a finite price above zero, each once, under their coin id."""
    priced = priced_quotes(staging).where((F.col("current_price") > 0) & (F.col("current_price") < float("inf")))
    return with_coin_id(priced.dropDuplicates(["seq"]))


def prices_in_lead_coin(staging: DataFrame, lead: str) -> DataFrame:
    """Every quote of another coin at the lead coin's latest price by then.

    An as-of join in hours: within an hour, one sorted pass carries the lead
    coin's quotes forward; before its first one, the last of the hours before
    counts.  That carry-over holds one row per hour, whatever the number of coins.
    """
    quotes = usable_quotes(staging).select(
        "seq", "fetched_at", "id", F.col("current_price").alias("price"), F.date_trunc("hour", "fetched_at").alias("hour"))
    led = F.when(F.col("id") == lead, F.struct(F.col("fetched_at").alias("lead_fetched_at"), F.col("price").alias("lead_price_usd")))
    quotes = quotes.withColumn("led", led)
    hours = quotes.groupBy("hour").agg(F.max_by("led", F.when(F.col("led").isNotNull(), F.struct("fetched_at", "seq"))).alias("last"))
    earlier = Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)  # one row per hour
    carried = hours.select("hour", F.last("last", ignorenulls=True).over(earlier).alias("carried"))
    order = Window.partitionBy("hour").orderBy("fetched_at", F.col("led").isNull(), "seq")
    so_far = F.last("led", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    found = (quotes.withColumn("so_far", so_far).where(F.col("id") != lead).join(carried, "hour")
             .select("seq", "fetched_at", "id", F.col("price").alias("price_usd"), F.coalesce("so_far", "carried").alias("l")))
    return found.select("seq", "fetched_at", "id", "price_usd", "l.lead_fetched_at", "l.lead_price_usd",
                        (F.col("price_usd") / F.col("l.lead_price_usd")).alias("price_in_lead"))


def forecast_features_daily(staging: DataFrame) -> DataFrame:
    """Per coin and day, what was known by then and the return that followed.

    Quotes are averaged to one price per coin and day first; the windows run over
    those series, by calendar day, so gaps give nulls and not older prices.
    """
    daily = usable_quotes(staging).groupBy("id", DAY).agg(F.avg("current_price").alias("price"))
    series = Window.partitionBy("id").orderBy(F.unix_date(day_date(DAY)))

    def back(days: int):
        return F.log(F.col("price") / F.first("price").over(series.rangeBetween(-days, -days)))

    returns = daily.select("id", DAY, "price", back(1).alias("return_1d"), back(7).alias("return_7d"), back(30).alias("return_30d"))
    known = returns.select("*", F.stddev_samp("return_1d").over(series.rangeBetween(-29, 0)).alias("volatility_30d"),
                           F.first("return_1d").over(series.rangeBetween(1, 1)).alias("next_return_1d"))
    market = returns.groupBy(DAY).agg(F.avg("return_1d").alias("market_return_1d"))
    return known.join(market, DAY).select("id", DAY, "price", "return_1d", "return_7d", "return_30d", "volatility_30d",
                                          "market_return_1d", "next_return_1d")


def run_prices_in_lead_coin(spark: SparkSession, base_dir: str, lead: str = "aurelix") -> DataFrame:
    return prices_in_lead_coin(read_table(spark, base_dir, "staging_quotes"), lead)


def run_forecast_features_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    return forecast_features_daily(read_table(spark, base_dir, "staging_quotes"))
