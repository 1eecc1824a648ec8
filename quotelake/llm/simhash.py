"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits, each the majority vote of the document's shingle
hashes, so texts that share most shingles differ in few bits.  Fingerprints
within a bit distance are found by joining binary tries with themselves: pairs
of nodes are walked down together, the bits in which they differ add up, and a
pair is dropped once they exceed the allowance.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.llm.common import connected, dealt, read, saved

BITS = 64
#: Node pairs walked down at once, shingles voted on at once: these bound memory.
PAIRS, VOTES = 1 << 20, 1 << 16


def fingerprint_of(text: str | None, shingle: int = 3) -> int:
    """Fingerprint of one text as an unsigned integer.

    A-Z are lower-cased and words are split at ASCII white space.  Every run of
    ``shingle`` words counts, repeats included; shorter texts count as a whole,
    and a text without words (null too) has fingerprint zero.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.append(0, ends[:-1] + 1)
    last = ends[min(shingle, len(words)) - 1:]
    votes = np.zeros(BITS, np.int64)
    for i in range(0, len(last), VOTES):
        hashes = [xxhash.xxh64_intdigest(line[a:b], 42)
                  for a, b in zip(starts[i:i + VOTES].tolist(), last[i:i + VOTES].tolist(), strict=False)]
        bits = np.unpackbits(np.array(hashes, ">u8").view(np.uint8).reshape(-1, 8), axis=1)
        votes += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(votes * 2 > len(last)).tobytes(), "big")


def fingerprint(text: Column, shingle: int = 3) -> Column:
    """Fingerprint of a text column, as the long with the same 64 bits."""
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint_of(t, shingle) for t in texts], np.uint64).view(np.int64))

    return F.pandas_udf(of, "long")(text)


def trie_pairs(keys: np.ndarray, first: np.ndarray, last: np.ndarray, depth: int,
               max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of keys that differ in 1 to ``max_bits`` bits, as pairs of arrays.

    ``keys`` are sorted unsigned integers, each range ``first[i]:last[i]`` of
    distinct keys equal in their first ``depth`` bits is one trie.  A node is a
    range of keys; its children split that range at the next bit.
    """
    ones = {}
    stack = [(depth, first, last, first, last, np.zeros(len(first), np.int8))]
    while stack:
        depth, a, a_end, b, b_end, differ = stack.pop()
        if len(a) > PAIRS:
            half = len(a) // 2
            stack += [(depth, *(x[part] for x in (a, a_end, b, b_end, differ)))
                      for part in (slice(half), slice(half, None))]
            continue
        if not len(a):
            continue
        if depth == BITS:
            yield a, b
            continue
        if depth not in ones:
            bit = (keys >> np.uint64(BITS - 1 - depth)) & np.uint64(1)
            ones[depth] = np.append(0, np.cumsum(bit, dtype=np.int64))
        a_mid, b_mid = (hi - (ones[depth][hi] - ones[depth][lo]) for lo, hi in ((a, a_end), (b, b_end)))
        same, other = a == b, a != b
        children = [(a, a_mid, b, b_mid, differ), (a_mid, a_end, b_mid, b_end, differ),
                    (a, a_mid, b_mid, b_end, differ + 1),
                    tuple(x[other] for x in (a_mid, a_end, b, b_mid, differ + 1))]
        kept = []
        for x, x_end, y, y_end, d in children:
            alive = (x < x_end) & (y < y_end) & (d <= max_bits) & ((x != y) | (x_end - x > 1))
            kept.append([v[alive] for v in (x, x_end, y, y_end, d)])
        stack.append((depth + 1, *(np.concatenate(v) for v in zip(*kept, strict=True))))


class Groups:
    """Smallest member of each group, as pairs of members are merged in."""

    def __init__(self, size: int) -> None:
        self.root = np.arange(size)

    def merge(self, a: np.ndarray, b: np.ndarray) -> None:
        while len(a):
            a, b = self.root[a], self.root[b]
            apart = a != b
            a, b = a[apart], b[apart]
            np.minimum.at(self.root, np.maximum(a, b), np.minimum(a, b))
            while (up := self.root[self.root]).tobytes() != self.root.tobytes():
                self.root = up


def linked(fingerprints: DataFrame, max_bits: int = 2, slice_rows: int = 200_000) -> DataFrame:
    """Group fingerprints that differ in at most ``max_bits`` bits.

    ``fingerprints`` has distinct longs ``fingerprint`` with a distinct long
    ``id`` each.  Returns ``node`` and ``component`` for every id that reaches
    a smaller one over links: the smallest such id.

    The bits are cut into ``max_bits + 2`` blocks.  Links leave at least two of
    them untouched, so there is one set of tries for each two blocks, ordered
    with those in front: its tries are the fingerprints equal in both, spread
    over the tasks.  A task merges its own links and returns one link per
    fingerprint at most.
    """
    cuts = np.linspace(0, BITS, max_bits + 3).astype(int)
    blocks = list(zip(cuts, cuts[1:], strict=False))
    leads = list(combinations(range(len(blocks)), 2))

    def moved(order: list[int]) -> Column:
        value = F.lit(0).cast("long")
        for k in order:
            width = int(blocks[k][1] - blocks[k][0])
            part = F.shiftrightunsigned("fingerprint", int(BITS - blocks[k][1])).bitwiseAND((1 << width) - 1)
            value = F.shiftleft(value, width).bitwiseOR(part)
        return value

    orders = [[*lead, *(k for k in range(len(blocks)) if k not in lead)] for lead in leads]
    depths = [int(sum(blocks[k][1] - blocks[k][0] for k in lead)) for lead in leads]
    slices = max(1, fingerprints.count() * len(leads) // slice_rows)
    tries = (fingerprints.select("id", F.posexplode(F.array(*map(moved, orders))).alias("lead", "key"))
             .withColumn("slice", F.pmod(F.xxhash64("lead", F.shiftrightunsigned("key", BITS - min(depths))), F.lit(slices))))

    def join(rows: pd.DataFrame) -> pd.DataFrame:
        ids, place = np.unique(rows["id"].to_numpy(), return_inverse=True)
        groups = Groups(len(ids))
        for lead, depth in enumerate(depths):
            mine = np.flatnonzero(rows["lead"].to_numpy() == lead)
            keys = rows["key"].to_numpy()[mine].view(np.uint64)
            order = np.argsort(keys)
            keys, at = keys[order], place[mine[order]]
            first = np.flatnonzero(np.append(True, np.diff(keys >> np.uint64(BITS - depth)) != 0)[:len(keys)])
            last = np.append(first[1:], len(keys))
            many = last - first > 1
            for a, b in trie_pairs(keys, first[many], last[many], depth, max_bits):
                groups.merge(at[a], at[b])
        below = groups.root != np.arange(len(ids))
        return pd.DataFrame({"a": ids[below], "b": ids[groups.root[below]]})

    return connected(tries.groupBy("slice").applyInPandas(join, "a long, b long"))


def components(marked: DataFrame, max_bits: int = 2) -> DataFrame:
    """Component of every fingerprint: ``of`` (the fingerprint) and ``component_id``,
    the smallest ``doc_id`` that its documents reach over links.

    ``marked`` has ``doc_id`` and ``fingerprint``.  A null ``doc_id`` names no
    component; one whose documents all lack an id has a null ``component_id``.
    """
    distinct = saved(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("lowest"))
                     .withColumn("id", F.coalesce("lowest", F.xxhash64("fingerprint"))), "distinct")
    groups = linked(distinct.select("id", "fingerprint"), max_bits)
    return (distinct.join(groups, distinct["id"] == groups["node"], "left")
            .select(F.col("fingerprint").alias("of"), F.coalesce("component", "lowest").alias("component_id")))


def near_copies(documents: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """Fingerprint and group of every document.

    ``documents`` has ``doc_id`` (long) and ``text``.  Returns one row per input
    row: ``doc_id``, ``fingerprint`` (long) and ``component_id``, the smallest
    ``doc_id`` that is reachable over links, itself included.  Null and empty
    texts share fingerprint zero and are linked like any other.
    """
    marked = saved(documents.select("doc_id", fingerprint(F.col("text"), shingle).alias("fingerprint")), "fingerprints")
    placed = components(marked, max_bits)
    return (marked.join(dealt(placed), F.col("fingerprint") == F.col("of"))
            .select("doc_id", "fingerprint", "component_id"))


def one_of_each(documents: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """The documents with one row of every near-duplicate group, columns unchanged.

    Rows are numbered as they come and the first of each group stays, so null
    and repeated ids do no harm.
    """
    rows = saved(documents.select(F.struct("*").alias("document"), F.monotonically_increasing_id().alias("doc_id"),
                                  fingerprint(F.col("text"), shingle).alias("fingerprint")), "documents")
    first = components(rows.select("doc_id", "fingerprint"), max_bits).select(F.col("component_id").alias("doc_id"))
    return rows.join(first.distinct(), "doc_id", "left_semi").select("document.*")


def run_document_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents: three-word shingles, two bits."""
    found = near_copies(read(spark, folder, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
