"""Shared shapes of quote data: valid rows, coin keys, one row per quote,
latest quote per coin-day and the daily price series of silver."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.functions.columns import CORE_FIELDS, all_present, coin_id, day_date, nan_free_price
from quotelake.operators.clean import latest_per_key

DAY = "anomesdia"


def valid_quotes(staging: DataFrame, extra_required: Sequence[str] = ()) -> DataFrame:
    """Rows carrying every core field (plus ``extra_required``)."""
    return staging.where(all_present(tuple(CORE_FIELDS) + tuple(extra_required)))


def priced_quotes(staging: DataFrame) -> DataFrame:
    """Valid rows whose price is a number (NaN left out)."""
    return valid_quotes(staging).where(~F.isnan("current_price"))


def with_coin_id(df: DataFrame, column: str = "id", raw: str | None = None) -> DataFrame:
    """Replace ``column`` with the normalized coin key (keeping the raw id as
    ``raw`` when asked)."""
    if raw:
        df = df.withColumn(raw, F.col(column))
    return df.withColumn(column, coin_id(column))


def one_per_quote(df: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Collapse landed copies: one row per ``keys`` + ``seq``.

    Copies of a quote share ``seq`` and are identical, so any copy serves.
    The aggregate is partial before its shuffle (on the quote, which spreads
    evenly), so repeated rows never travel twice.
    """
    group = list(keys) + ["seq"]
    rest = [c for c in columns if c not in group]
    return df.groupBy(*group).agg(*[F.first(c).alias(c) for c in rest])


def latest_per_coin_day(df: DataFrame, keys: Sequence[str] = ("id", DAY)) -> DataFrame:
    """The row with the latest ``fetched_at`` (ties to the highest ``seq``) per key."""
    return latest_per_key(df, keys)


def daily_prices(silver: DataFrame) -> DataFrame:
    """Daily price per exact silver ``(id, anomesdia)``.

    The mean of ``current_price`` over the day's distinct quotes (history
    copies count once), ignoring NaN; a day with only NaN has no price and
    no row.  Output: id, anomesdia, day (DATE), price.
    """
    quotes = (silver.groupBy("id", DAY, "seq")
                    .agg(F.max(nan_free_price("current_price")).alias("p")))
    return (quotes.groupBy("id", DAY).agg(F.avg("p").alias("price"))
                  .where(F.col("price").isNotNull())
                  .withColumn("day", day_date(DAY)))
