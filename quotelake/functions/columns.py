"""Scalar column expressions.

All of them are built-in Spark functions, so they stay inside whole-stage
code generation and push down where Spark can push them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# The payload fields a quote must carry to be kept by validation.
CORE_FIELDS = ("id", "name", "symbol", "current_price")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def all_present(columns=CORE_FIELDS) -> Column:
    """True when none of ``columns`` is NULL.

    Only NULL fails: NaN, blank strings, zero and negative values pass.  One
    conjunction of ``isNotNull`` becomes a single pushed-down scan filter.
    """
    return reduce(lambda a, b: a & b, [_col(c).isNotNull() for c in columns])


def coin_id(c: str | Column = "id") -> Column:
    """Normalized coin key: U+0020 stripped at both ends, then lower case.

    Spark's ``trim`` removes only the ASCII space, so tabs and no-break spaces
    stay and keep such spellings apart; an all-space id becomes ''.
    """
    return F.lower(F.trim(_col(c)))


def label(c: str | Column = "name") -> Column:
    """A display label with U+0020 stripped at both ends and case kept."""
    return F.trim(_col(c))


def rounded(c: str | Column = "current_price", scale: int = 4) -> Column:
    """Round to ``scale`` decimals, halves away from zero; NaN stays NaN."""
    return F.round(_col(c), scale)


def nan_free_price(c: str | Column = "current_price") -> Column:
    """The price, or NULL when it is NaN, so that averages skip it."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def day_key(ts: str | Column) -> Column:
    """The UTC calendar day of an instant as a ``YYYYMMDD`` string.

    ``to_utc_timestamp(ts, current_timezone())`` shifts the instant so that
    formatting in the session zone prints UTC wall time, whatever that zone is.
    """
    return F.date_format(F.to_utc_timestamp(_col(ts), F.current_timezone()), "yyyyMMdd")


def day_date(key: str | Column = "anomesdia") -> Column:
    """A ``YYYYMMDD`` key as a DATE; NULL when it is not a calendar date."""
    return F.to_date(F.try_to_timestamp(_col(key), F.lit("yyyyMMdd")))


def days_between_keys(later: str | Column, earlier: str | Column) -> Column:
    """Whole calendar days from day key ``earlier`` to day key ``later``."""
    return F.datediff(day_date(later), day_date(earlier))
