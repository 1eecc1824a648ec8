"""Where a pattern matches in a text column, in built-in SQL functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def matches(text: Column, pattern: str) -> Column:
    """Leftmost, non-overlapping matches of a regular expression."""
    return F.regexp_extract_all(text, F.lit(pattern), F.lit(0))


def gaps(text: Column, found: Column, pattern: str) -> Column:
    """The texts before, between and after the matches: one more than there are."""
    return F.when(F.size(found) > 0, F.split(text, pattern, -1)).otherwise(F.array(text))


def placed(text: Column, found: Column, pattern: str) -> Column:
    """Matches with their place: ``array<struct<start, end, match>>``, in code
    points, end exclusive.  ``found`` must hold the matches of ``pattern``."""
    def add(done: Column, pair: Column) -> Column:
        start = done["at"] + F.length(pair["gap"])
        end = start + F.length(pair["match"])
        spot = F.struct(start.alias("start"), end.alias("end"), pair["match"].alias("match"))
        return F.struct(end.alias("at"), F.concat(done["spots"], F.array(spot)).alias("spots"))

    empty = F.from_json(F.lit("[]"), "array<struct<start:int,end:int,match:string>>")
    pairs = F.arrays_zip(F.slice(gaps(text, found, pattern), 1, F.size(found)).alias("gap"), found.alias("match"))
    done = F.aggregate(pairs, F.struct(F.lit(0).alias("at"), empty.alias("spots")), add, lambda x: x["spots"])
    return F.when(F.size(found) > 0, done).otherwise(empty)
