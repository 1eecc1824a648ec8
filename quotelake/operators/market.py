"""Market analytics over the quote layers: boards, returns, trends and totals.

Every series is first reduced to one row per coin and day (partial
aggregates, so a heavily quoted coin never lands whole on one task); the
per-coin windows then run over at most one row per calendar day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotelake.functions.columns import day_date
from quotelake.operators.quotes import (
    daily_prices,
    latest_per_coin_day,
    one_per_quote,
    priced_quotes,
    valid_quotes,
    with_coin_id,
)
from quotelake.sources.tables import DAY, read_table

def fetch_order():
    """Order of a fetch within a coin: earlier fetch first, then lower seq."""
    return F.struct(F.col("fetched_at"), F.col("seq"))


def whole(column: str) -> Column:
    """A BIGINT column as a decimal, whose sums don't overflow."""
    return F.col(column).cast("decimal(20,0)")


def latest_quote_per_coin(staging: DataFrame) -> DataFrame:
    """The most recent valid quote of every normalized coin id."""
    latest = latest_per_coin_day(with_coin_id(valid_quotes(staging)), keys=("id",))
    return latest.select("id", "fetched_at", DAY, "current_price", "market_cap",
                         "market_cap_rank", "symbol", "name")


def _with_previous(daily: DataFrame) -> DataFrame:
    w = Window.partitionBy("id").orderBy(DAY)
    return (daily.withColumn("prev_anomesdia", F.lag(DAY).over(w))
                 .withColumn("prev_price", F.lag("price").over(w)))


def _simple_return(price: str = "price", prev: str = "prev_price"):
    return F.when(F.col(prev) != 0, F.col(price) / F.col(prev) - 1)


def coin_daily_returns(silver: DataFrame) -> DataFrame:
    """Day-over-day change of each coin's daily price (silver ids, exact)."""
    series = _with_previous(daily_prices(silver))
    return series.select("id", DAY, "price", "prev_anomesdia",
                         _simple_return().alias("daily_return"))


def rolling_7day_average(silver: DataFrame, days: int = 7) -> DataFrame:
    """Trailing ``days``-calendar-day mean of each coin's daily price.

    A range frame over the day number, so missing days are skipped rather
    than counted as zero, and each priced day weighs once.
    """
    daily = daily_prices(silver).withColumn("dn", F.unix_date("day"))
    w = Window.partitionBy("id").orderBy("dn").rangeBetween(-(days - 1), 0)
    return daily.select("id", DAY, "price", F.avg("price").over(w).alias("avg_7d"),
                        F.count(F.lit(1)).over(w).alias("days_in_window"))


def _utc_instant(ts: str):
    return F.to_utc_timestamp(F.col(ts), F.current_timezone())


def weekly_ohlc(staging: DataFrame) -> DataFrame:
    """Open, high, low and close per normalized coin and UTC week (Monday start)."""
    quotes = with_coin_id(priced_quotes(staging))
    quotes = quotes.withColumn("week_start", F.to_date(F.date_trunc("week", _utc_instant("fetched_at"))))
    quotes = one_per_quote(quotes, ["id", "week_start"], ["fetched_at", "current_price"])
    return quotes.groupBy("id", "week_start").agg(
        F.min_by("current_price", fetch_order()).alias("open"),
        F.max("current_price").alias("high"),
        F.min("current_price").alias("low"),
        F.max_by("current_price", fetch_order()).alias("close"),
        F.count(F.lit(1)).alias("quotes"),
    )


def top_movers_per_day(silver: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` coins by absolute daily return on each day (ties by id).

    A coin's first day and days after a zero price have no return and are
    not ranked.  The rank filter becomes a group limit applied before the
    shuffle, so each day ships at most ``top`` rows per task.
    """
    returns = coin_daily_returns(silver).where(F.col("daily_return").isNotNull())
    w = Window.partitionBy(DAY).orderBy(F.abs("daily_return").desc(), F.col("id").asc())
    ranked = returns.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
    return ranked.select(DAY, F.col("rank").cast("int").alias("rank"), "id", "daily_return")


def market_cap_rank_changes(staging: DataFrame) -> DataFrame:
    """Each coin's day rank (latest quote of the day) against its previous day."""
    quotes = with_coin_id(valid_quotes(staging, ["market_cap_rank"]))
    daily = latest_per_coin_day(quotes).select("id", DAY, "market_cap_rank")
    w = Window.partitionBy("id").orderBy(DAY)
    prev = F.lag("market_cap_rank").over(w)
    return daily.select("id", DAY, "market_cap_rank", prev.alias("prev_rank"),
                        (prev - F.col("market_cap_rank")).alias("rank_change"))


def coin_first_last_seen(staging: DataFrame) -> DataFrame:
    """First and last landing day, distinct days and distinct quotes per coin."""
    quotes = with_coin_id(valid_quotes(staging)).select("id", DAY, "seq")
    per_day = quotes.distinct().groupBy("id", DAY).agg(F.count(F.lit(1)).alias("q"))
    # Day keys aggregate as integers (fixed-width, hash aggregation), then
    # print back as eight-digit keys.
    n = F.col(DAY).try_cast("int")
    out = per_day.groupBy("id").agg(
        F.min(n).alias("first_n"), F.max(n).alias("last_n"),
        F.count(F.lit(1)).alias("days"), F.sum("q").alias("quotes"))
    return out.select("id", F.lpad(F.col("first_n").cast("string"), 8, "0").alias("first_day"),
                      F.lpad(F.col("last_n").cast("string"), 8, "0").alias("last_day"),
                      "days", "quotes")


def missing_days_per_coin(staging: DataFrame) -> DataFrame:
    """Calendar days strictly between a coin's first and last day with no valid row.

    Built from the gaps between consecutive quoted days, so the output is
    proportional to the missing days and no calendar is joined in.
    """
    days = (with_coin_id(valid_quotes(staging)).select("id", day_date(DAY).alias("d"))
            .distinct())
    w = Window.partitionBy("id").orderBy("d")
    gaps = (days.withColumn("next_d", F.lead("d").over(w))
                .where(F.datediff("next_d", "d") > 1))
    return gaps.select("id", F.explode(F.sequence(F.date_add("d", 1), F.date_sub("next_d", 1)))
                       .alias("missing_day"))


def price_volatility_per_coin(silver: DataFrame) -> DataFrame:
    """Sample standard deviation of each coin's daily log returns."""
    series = _with_previous(daily_prices(silver))
    log_ret = F.when((F.col("price") > 0) & (F.col("prev_price") > 0),
                     F.log(F.col("price") / F.col("prev_price")))
    return (series.withColumn("r", log_ret).groupBy("id")
                  .agg(F.count("r").alias("returns"), F.stddev_samp("r").alias("volatility")))


def market_dominance_per_day(staging: DataFrame) -> DataFrame:
    """Each coin's share of the day's total market capitalisation.

    A coin-day's cap is that of its latest quote; the day total is a window
    sum over at most one row per coin, so a day never exceeds the number of
    listed coins.  It is added up as a decimal, as it can exceed a BIGINT.
    """
    quotes = with_coin_id(valid_quotes(staging, ["market_cap"]))
    daily = latest_per_coin_day(quotes).select(DAY, "id", "market_cap")
    total = F.sum(whole("market_cap")).over(Window.partitionBy(DAY)).cast("double")
    return daily.select(DAY, "id", "market_cap",
                        F.when(total != 0, F.col("market_cap") / total).alias("share"))


def market_totals_per_day(staging: DataFrame) -> DataFrame:
    """Coins, total market cap (a decimal, as it can exceed a BIGINT) and total
    volume per day from latest coin-day quotes."""
    daily = latest_per_coin_day(with_coin_id(valid_quotes(staging)))
    return daily.groupBy(DAY).agg(
        F.count(F.lit(1)).alias("coins"),
        F.sum(whole("market_cap")).alias("total_market_cap"),
        F.sum("total_volume").alias("total_volume"))


def intraday_price_stats(staging: DataFrame) -> DataFrame:
    """Per normalized coin and day, statistics over every distinct quote."""
    quotes = with_coin_id(valid_quotes(staging))
    quotes = one_per_quote(quotes, ["id", DAY], ["fetched_at", "current_price"])
    return quotes.groupBy("id", DAY).agg(
        F.count(F.lit(1)).alias("quotes"),
        F.avg("current_price").alias("avg_price_usd"),
        F.min("current_price").alias("min_price_usd"),
        F.max("current_price").alias("max_price_usd"),
        F.min_by("current_price", fetch_order()).alias("open_price"),
        F.max_by("current_price", fetch_order()).alias("close_price"),
    )


def forward_fill_daily_prices(silver: DataFrame) -> DataFrame:
    """A gap-free daily series per coin, carrying the last price over gaps.

    Each priced day expands to itself plus the unpriced days before the next
    priced day, so the work is proportional to the output.
    """
    daily = daily_prices(silver)
    w = Window.partitionBy("id").orderBy("day")
    spans = daily.withColumn("next_day", F.lead("day").over(w))
    spans = spans.withColumn(
        "fill", F.when(F.col("next_day").isNull(), F.array(F.col("day")))
                 .otherwise(F.sequence(F.col("day"), F.date_sub("next_day", 1))))
    out = spans.select("id", "price", "day", F.explode("fill").alias("d"))
    return out.select("id", F.col("d").alias("day"), "price",
                      (F.col("d") != F.col("day")).alias("filled"))


def price_trend_per_coin(silver: DataFrame) -> DataFrame:
    """Least-squares fit of ln(price) on the day number per coin, with the
    next-day price the fit implies.  Coins with fewer than two positive
    price days give no row."""
    daily = (daily_prices(silver).where(F.col("price") > 0)
             .select("id", F.unix_date("day").cast("double").alias("x"),
                     F.log("price").alias("y")))
    fit = daily.groupBy("id").agg(
        F.count(F.lit(1)).alias("days"),
        F.regr_slope("y", "x").alias("b"),
        F.regr_intercept("y", "x").alias("a"),
        F.max("x").alias("x_last"))
    fit = fit.where(F.col("days") >= 2)
    return fit.select("id", "days", F.col("b").alias("slope_per_day"),
                      F.exp(F.col("a") + F.col("b") * (F.col("x_last") + 1)).alias("next_day_price"))


def coin_price_range(gold: DataFrame, first_day: str, last_day: str) -> DataFrame:
    """Lowest and highest price of each coin over ``[first_day, last_day]``.

    The bounds compare as ``YYYYMMDD`` strings and reach the scan as pushed
    filters (and as partition pruning on a day-partitioned store).
    """
    rows = gold.where((F.col(DAY) >= first_day) & (F.col(DAY) <= last_day))
    return rows.groupBy("id").agg(
        F.countDistinct(DAY).alias("days"),
        F.min("min_price_usd").alias("low"),
        F.max("max_price_usd").alias("high"))


# Jobs over the tables in a folder.

def run_latest_quote_per_coin(spark: SparkSession, base_dir: str) -> DataFrame:
    return latest_quote_per_coin(read_table(spark, base_dir, "staging_quotes"))


def run_coin_daily_returns(spark: SparkSession, base_dir: str) -> DataFrame:
    return coin_daily_returns(read_table(spark, base_dir, "silver_quotes"))


def run_rolling_7day_average(spark: SparkSession, base_dir: str) -> DataFrame:
    return rolling_7day_average(read_table(spark, base_dir, "silver_quotes"))


def run_weekly_ohlc(spark: SparkSession, base_dir: str) -> DataFrame:
    return weekly_ohlc(read_table(spark, base_dir, "staging_quotes"))


def run_top_movers_per_day(spark: SparkSession, base_dir: str) -> DataFrame:
    return top_movers_per_day(read_table(spark, base_dir, "silver_quotes"))


def run_market_cap_rank_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    return market_cap_rank_changes(read_table(spark, base_dir, "staging_quotes"))


def run_coin_first_last_seen(spark: SparkSession, base_dir: str) -> DataFrame:
    return coin_first_last_seen(read_table(spark, base_dir, "staging_quotes"))


def run_missing_days_per_coin(spark: SparkSession, base_dir: str) -> DataFrame:
    return missing_days_per_coin(read_table(spark, base_dir, "staging_quotes"))


def run_price_volatility_per_coin(spark: SparkSession, base_dir: str) -> DataFrame:
    return price_volatility_per_coin(read_table(spark, base_dir, "silver_quotes"))


def run_market_dominance_per_day(spark: SparkSession, base_dir: str) -> DataFrame:
    return market_dominance_per_day(read_table(spark, base_dir, "staging_quotes"))


def run_market_totals_per_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """The totals with the market cap as a BIGINT: null on days when it doesn't fit one."""
    totals = market_totals_per_day(read_table(spark, base_dir, "staging_quotes"))
    return totals.withColumn("total_market_cap", F.col("total_market_cap").try_cast("long"))


def run_intraday_price_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return intraday_price_stats(read_table(spark, base_dir, "staging_quotes"))


def run_forward_fill_daily_prices(spark: SparkSession, base_dir: str) -> DataFrame:
    return forward_fill_daily_prices(read_table(spark, base_dir, "silver_quotes"))


def run_price_trend_per_coin(spark: SparkSession, base_dir: str) -> DataFrame:
    return price_trend_per_coin(read_table(spark, base_dir, "silver_quotes"))


# The June 2025 window used by the range report.
RANGE_FIRST_DAY = "20250601"
RANGE_LAST_DAY = "20250630"


def run_coin_price_range_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return coin_price_range(read_table(spark, base_dir, "gold_history"),
                            RANGE_FIRST_DAY, RANGE_LAST_DAY)

