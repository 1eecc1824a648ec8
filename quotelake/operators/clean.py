"""Validation, deduplication, stamping and normalization of quote rows."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotelake.functions.columns import CORE_FIELDS, all_present, coin_id, day_key, label, rounded

DAY = "anomesdia"
# Newest first: the latest fetch wins, and within one fetch the later record.
NEWEST_FIRST = ("fetched_at", "seq")


def require_columns(df: DataFrame, columns: Sequence[str] = CORE_FIELDS) -> DataFrame:
    """Drop a row when any of ``columns`` is NULL (NaN and blanks pass)."""
    return df.where(all_present(columns))


def clock(at: datetime | str | Column | None = None) -> Column:
    """The processing time of a run: ``at`` when given, else the query's clock.

    ``current_timestamp()`` is folded to one value per query, so every row
    of a write shares it.
    """
    if at is None:
        return F.current_timestamp()
    if isinstance(at, Column):
        return at
    return F.lit(at).cast("timestamp")


def stamp_time(df: DataFrame, column: str, at=None) -> DataFrame:
    """Add (or overwrite) a processing-time column, placed last."""
    return df.drop(column).withColumn(column, clock(at))


def latest_per_key(df: DataFrame, keys: Sequence[str],
                   newest: Sequence[str] = NEWEST_FIRST) -> DataFrame:
    """Keep one whole row per key: the greatest by ``newest``, compared in order.

    A row_number filter over the key window.  Spark turns ``rank = 1`` into a
    per-partition group limit before the shuffle, so a hot key leaves every
    map task as one row and skew does not reach the reducers.
    """
    order = [F.col(c).desc_nulls_last() for c in newest]
    w = Window.partitionBy(*[F.col(k) for k in keys]).orderBy(*order)
    return (df.withColumn("_pick", F.row_number().over(w))
              .where(F.col("_pick") == 1)
              .drop("_pick"))


def dedupe_by_key(df: DataFrame, keys: Sequence[str] = ("id", DAY),
                  order_by: Sequence[str] | None = NEWEST_FIRST) -> DataFrame:
    """One row per key.  With ``order_by`` the newest row wins; without it the
    survivor is whichever Spark keeps (``dropDuplicates``)."""
    if not order_by:
        return df.dropDuplicates(list(keys))
    return latest_per_key(df, keys, order_by)


def normalize_keys(df: DataFrame, columns: Sequence[str] = ("id", "symbol")) -> DataFrame:
    """Trim U+0020 at both ends and lower-case key columns, in place."""
    return df.withColumns({c: coin_id(c) for c in columns})


def trim_labels(df: DataFrame, columns: Sequence[str] = ("name",)) -> DataFrame:
    """Trim U+0020 at both ends of label columns, keeping their case."""
    return df.withColumns({c: label(c) for c in columns})


def round_prices(df: DataFrame, columns: Sequence[str] = ("current_price",), scale: int = 4) -> DataFrame:
    """Round price columns to ``scale`` decimals, halves away from zero."""
    return df.withColumns({c: rounded(c, scale) for c in columns})


def with_day_key(df: DataFrame, ts: str | Column, column: str = DAY) -> DataFrame:
    """Add the UTC ``YYYYMMDD`` day of ``ts`` (a column or a fixed instant)."""
    if not isinstance(ts, Column) and not (isinstance(ts, str) and ts in df.columns):
        ts = F.lit(ts).cast("timestamp")
    return df.withColumn(column, day_key(ts))


def normalize_quotes(df: DataFrame, scale: int = 4,
                     key_columns: Sequence[str] = ("id", "symbol"),
                     label_columns: Sequence[str] = ("name",),
                     price_columns: Sequence[str] = ("current_price",)) -> DataFrame:
    """Trim and lower-case keys, trim labels, round prices, in one projection."""
    changes = {c: coin_id(c) for c in key_columns}
    changes.update({c: label(c) for c in label_columns})
    changes.update({c: rounded(c, scale) for c in price_columns})
    return df.withColumns(changes)


def null_reasons(columns: Sequence[str] = CORE_FIELDS) -> Column:
    """Comma-separated names of the NULL fields among ``columns``, in order;
    NULL when all are present."""
    parts = [F.when(F.col(c).isNull(), F.lit(c)) for c in columns]
    joined = F.concat_ws(",", *parts)
    return F.when(joined != "", joined)
