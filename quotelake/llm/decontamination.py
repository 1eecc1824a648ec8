"""Benchmark passages inside training documents, small edits included.

An item with room for ``k`` edits is cut into ``k + 1`` pieces: ``k`` edits
can't touch all of them, so some piece is found unchanged wherever the item
occurs.  One automaton finds the pieces of all items in a single pass over a
text; Myers' bit-parallel algorithm then measures the edit distance around
each hit.  Upper and lower case count as equal.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.llm.common import read

#: Characters of benchmark text searched for in one pass over the documents.
BLOCK_CHARS = 4_000_000
#: Cased characters and the one character each is compared as, so that positions stay.
FOLDED = {i: folded for i, c in enumerate(map(chr, range(1 << 17)))
          if (folded := (c.upper() if len(c.upper()) == 1 else c).lower()[0]) != c}


def nearest(pattern: str, text: str) -> tuple[int, int]:
    """Least edit distance of ``pattern`` to any part of ``text``, and the end of
    the first such part (Myers 1999, bit-parallel)."""
    m = len(pattern)
    places: dict[str, int] = defaultdict(int)
    for i, c in enumerate(pattern):
        places[c] |= 1 << i
    full, top = (1 << m) - 1, 1 << (m - 1)
    up, down, distance = full, 0, m
    best, best_end = m, 0
    for end, c in enumerate(text, 1):
        equal = places.get(c, 0)
        vertical = equal | down
        horizontal = (((equal & up) + up) ^ up) | equal
        rise, fall = down | (full & ~(horizontal | up)), up & horizontal
        distance += bool(rise & top) - bool(fall & top)
        rise, fall = (rise << 1) & full, (fall << 1) & full
        up, down = fall | (full & ~(vertical | rise)), rise & vertical
        if distance < best:
            best, best_end = distance, end
    return best, best_end


class Items:
    """Benchmark items ready to be searched for."""

    def __init__(self, items: list[tuple[int, str]], error_share: float) -> None:
        self.items = [(i, text.translate(FOLDED), int(len(text) * error_share)) for i, text in items]
        pieces = defaultdict(list)
        for k, (_, text, edits) in enumerate(self.items):
            cuts = [len(text) * j // (edits + 1) for j in range(edits + 2)]
            for a, b in zip(cuts, cuts[1:], strict=False):
                pieces[text[a:b]].append((k, a, b - a))
        self.automaton = ahocorasick.Automaton()
        for piece, at in pieces.items():
            self.automaton.add_word(piece, at)
        self.automaton.make_automaton()

    def find(self, text: str) -> list[dict]:
        """The closest occurrence of every item within its number of edits."""
        text, starts = text.translate(FOLDED), defaultdict(set)
        for last, at in self.automaton.iter(text):
            for k, offset, size in at:
                starts[k].add(last + 1 - size - offset)
        found = []
        for k, where in sorted(starts.items()):
            item, pattern, edits = self.items[k]
            best = (edits + 1, 0, 0)
            where = sorted(where)
            while where and best[0]:
                # Hits whose windows meet belong to one stretch of text.
                n = next((i for i in range(1, len(where)) if where[i] - where[i - 1] > 2 * edits + len(pattern)), len(where))
                low, high = max(0, where[0] - edits), where[n - 1] + len(pattern) + edits
                distance, end = nearest(pattern, text[low:high])
                if distance < best[0]:
                    part = text[low:low + end]
                    _, size = nearest(pattern[::-1], part[::-1][:len(pattern) + edits])
                    best = (distance, low + end - size, low + end)
                where = where[n:]
            if best[0] <= edits:
                found.append({"item_id": item, "distance": best[0], "start": best[1], "end": best[2]})
        return found


def leaked(text: Column, items: list[tuple[int, str]], error_share: float = 0.05) -> Column:
    """Benchmark items found in a text column:
    ``array<struct<item_id, distance, start, end>>``, positions in characters."""
    def search(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        ready = Items(items, error_share)
        for texts in batches:
            yield pd.Series([ready.find(t or "") for t in texts], dtype=object)

    search.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.Series]}
    return F.pandas_udf(search, "array<struct<item_id:long,distance:int,start:int,end:int>>")(text)


def item_blocks(benchmark: DataFrame) -> Iterator[list[tuple[int, str]]]:
    """Benchmark items in blocks of bounded size; blank and null texts are left out,
    items with equal id and text come once."""
    block, size = [], 0
    rows = benchmark.select("item_id", "text").where("trim(text) != ''").distinct().orderBy("item_id", "text")
    for row in rows.toLocalIterator():
        block.append((row["item_id"], row["text"]))
        size += len(row["text"])
        if size >= BLOCK_CHARS:
            yield block
            block, size = [], 0
    if block:
        yield block


def contamination(documents: DataFrame, benchmark: DataFrame, error_share: float = 0.05) -> DataFrame:
    """Documents that hold a benchmark item, in any case, with edits in at most
    ``error_share`` of its characters.

    Returns ``doc_id``, ``item_id``, edit ``distance``, ``start`` and ``end``, one
    row per document row and item: its closest occurrence, the first of equals.
    Benchmarks larger than one block take one pass over the documents per block.
    """
    schema = "doc_id long, item_id long, distance int, start int, end int"
    found = documents.sparkSession.createDataFrame([], schema)
    for block in item_blocks(benchmark):
        found = found.union(documents.select("doc_id", F.inline(leaked(F.col("text"), block, error_share))))
    return found


def clean_of(documents: DataFrame, benchmark: DataFrame, error_share: float = 0.05) -> DataFrame:
    """The documents without any benchmark item, columns unchanged."""
    for block in item_blocks(benchmark):
        documents = documents.where(F.size(leaked(F.col("text"), block, error_share)) == 0)
    return documents


def run_benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item found in the documents, with one edit per 20 characters."""
    return contamination(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
