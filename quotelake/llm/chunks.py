"""Repeated passages found by content-defined anchors.

A gear hash rolls over the bytes of a text.  Wherever it is the least of 64 in
a row, the last 64 bytes are an anchor.  So every stretch of 127 bytes holds
one, periodic text too, and a passage has the same anchors in every document.
Anchors with equal digests are repeats; runs of them, extended byte by byte at
both ends, are passages.
"""

from __future__ import annotations

from collections.abc import Iterator
from os.path import commonprefix

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotelake.llm.common import dealt, discard, read, saved

#: One random 32-bit number per byte value.
GEAR = np.random.default_rng(32).integers(0, 1 << 32, 256, dtype=np.uint32)
#: Size of an anchor, and least distance of equal ones in text of a short period, in bytes.
SIZE, LEAST = 64, 16
#: Steps that double a window until it holds 64 hashes.
STEPS = (1, 2, 4, 8, 16, 32)
#: Bytes compared beyond a run; a passage that went on for more would have another anchor there.
NEAR = 128


def gear(data: bytes) -> np.ndarray:
    """Rolling hash after every byte: each of the last 32 bytes adds its number,
    shifted left by its distance."""
    h = GEAR[np.frombuffer(data, np.uint8)]
    for width in (1, 2, 4, 8, 16):
        older = np.zeros_like(h)
        older[width:] = h[:-width] << np.uint32(width)
        h = h + older
    return h


def anchors(data: bytes) -> list[int]:
    """Starts of all anchors of a text; one shorter than an anchor has none."""
    h = gear(data)[SIZE - 1:]
    room = sum(STEPS)
    low = np.pad(h, (0, max(0, room + 1 - len(h))), constant_values=(1 << 32) - 1)
    for step in STEPS:  # the least hash of every window
        low = np.minimum(low[:-step], low[step:])
    low = np.pad(low, room)
    for step in STEPS:  # the largest of those around every place
        low = np.maximum(low[:-step], low[step:])
    starts, last = [], -LEAST
    for start in np.flatnonzero(h == low[:len(h)]).tolist():
        if start - last >= LEAST or h[start] != h[last]:
            starts.append(start)
            last = start
    return starts


def anchored(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``start`` (in bytes of UTF-8) and ``digest`` of every anchor."""
    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for ids, texts in ((batch["doc_id"][i:i + 500], batch["text"][i:i + 500]) for i in range(0, len(batch), 500)):
                rows = []
                for doc_id, text in zip(ids, texts, strict=True):
                    data = (text or "").encode("utf-8", "surrogatepass")
                    rows += [(doc_id, start, xxhash.xxh3_64_intdigest(data[start:start + SIZE]) - (1 << 63)) for start in anchors(data)]
                yield pd.DataFrame(rows, columns=["doc_id", "start", "digest"])

    return (documents.where("doc_id IS NOT NULL").select("doc_id", "text")
            .mapInPandas(split, "doc_id long, start int, digest long"))


def runs(spans: DataFrame) -> DataFrame:
    """``spans`` (``doc_id``, ``start``, ``end``) with a number ``run`` that those which meet share."""
    order = Window.partitionBy("doc_id").orderBy("start", "end")
    before = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    apart = spans.withColumn("apart", F.coalesce(F.col("start") > before, F.lit(True)).cast("int"))
    return apart.withColumn("run", F.sum("apart").over(order.rowsBetween(Window.unboundedPreceding, 0))).drop("apart")


def alike(a: Column, b: Column) -> Column:
    """Number of equal characters at the start of two texts."""
    def of(x: pd.Series, y: pd.Series) -> pd.Series:
        return pd.Series([len(commonprefix(pair)) for pair in zip(x, y, strict=True)], dtype="int32")

    of.__annotations__ = {"x": pd.Series, "y": pd.Series, "return": pd.Series}
    return F.pandas_udf(of, "int")(a, b)


def extended(found: DataFrame, documents: DataFrame) -> DataFrame:
    """Runs of anchors with all bytes before and after them that their first copies share.

    ``low`` and ``high`` are the outermost anchors: ``start`` and ``first``, the
    ``doc_id`` and ``start`` of the first copy.
    """
    low, high = F.col("low"), F.col("high")
    ends = [(F.col("doc_id"), low["start"]), (low["first"]["doc_id"], low["first"]["start"]),
            (F.col("doc_id"), high["start"] + SIZE), (high["first"]["doc_id"], high["first"]["start"] + SIZE)]
    spots = F.array(*[F.struct(F.lit(k).alias("side"), i.alias("of"), at.alias("at")) for k, (i, at) in enumerate(ends)])
    run = ["doc_id", low["start"].alias("start"), (high["start"] + SIZE).alias("end"), "first_doc_id"]
    texts = documents.where("doc_id IS NOT NULL").select(F.col("doc_id").alias("of"), F.col("text").cast("binary").alias("data"))
    near = found.select(*run, F.explode(spots).alias("spot")).select("doc_id", "start", "end", "first_doc_id", "spot.*").join(texts, "of")
    part = F.expr(f"if(side < 2, reverse(hex(substring(data, greatest(at - {NEAR}, 0) + 1, least(at, {NEAR})))),"
                  f" hex(substring(data, at + 1, {NEAR})))")
    sides = near.withColumn("part", part).groupBy("doc_id", "start", "end", "first_doc_id").agg(
        *[F.max(F.when(F.col("side") == k, F.col("part"))).alias(f"part{k}") for k in range(4)])
    more = lambda a, b: F.call_function("div", alike(a, b), F.lit(2)).cast("int")  # two hex digits a byte
    return sides.select("doc_id", (F.col("start") - more("part0", "part1")).alias("start"),
                        (F.col("end") + more("part2", "part3")).alias("end"), "first_doc_id")


def repeated_passages(documents: DataFrame, least_bytes: int = 128) -> DataFrame:
    """Passages that another document, or the same one further up, holds too.

    ``documents`` has a long ``doc_id`` and ``text``.  Returns ``doc_id``, ``start``
    and ``end`` in bytes, and ``first_doc_id``, the smallest id that has part of the
    passage first.  The first copy of a passage is not listed.  Repeated anchors
    that meet make one passage.  It is extended as far as the first copies of its
    outermost anchors go on alike, and reported from ``least_bytes`` on.  Rows
    without an id are left out, rows that share id and text count once.
    """
    every = saved(anchored(documents), "anchors")
    # Most anchors occur once.  Digests alone tell which don't, and only those bring their places along.
    known = every.groupBy("digest").count().where("count > 1").select("digest")
    places = saved(every.join(dealt(known), "digest"), "places")
    discard(every)
    at = F.struct("doc_id", "start")
    first = places.groupBy("digest").agg(F.min(at).alias("first"))
    repeats = places.join(dealt(first), "digest").where(at != F.col("first")).select(
        "doc_id", "start", (F.col("start") + SIZE).alias("end"), "first").distinct()
    anchor = F.struct("start", "first")
    found = runs(repeats).groupBy("doc_id", "run").agg(
        F.min(anchor).alias("low"), F.max(anchor).alias("high"), F.min("first.doc_id").alias("first_doc_id"))
    return (runs(extended(found, documents)).groupBy("doc_id", "run")
            .agg(F.min("start").alias("start"), F.max("end").alias("end"), F.min("first_doc_id").alias("first_doc_id"))
            .where(F.col("end") - F.col("start") >= least_bytes).drop("run"))


def run_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of 128 bytes or more that repeat across the documents."""
    return repeated_passages(read(spark, folder, "documents"))
