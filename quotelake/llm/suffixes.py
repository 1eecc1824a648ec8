"""Exact removal of repeated byte strings by suffix sorting.

A byte goes if a string of ``length`` bytes that covers it also starts
earlier in the corpus.  Sorting all suffixes of a corpus would compare far more
text than repeats, so candidates come first: every string of that length
contains one gram with the lowest hash, and equal strings contain it at the
same place.  Only stretches of text whose gram recurs are sorted, together
with all others of that gram.

The sort is deep-shallow: suffixes are parted word by word down to a shallow
depth, as multikey quicksort does, and those still tied go through a blind
trie, which compares each of them with one other string only.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.llm.common import dealt, discard, read, saved

#: Bytes of a gram, and of text looked at in one go.
GRAM, PIECE = 32, 1 << 22
#: Words of 8 bytes that are sorted before tries take over.
SHALLOW = 4
#: Stretches sorted by one task; a gram with more of them is matched string by string.
TASK_ROWS, HOT = 50_000, 20_000
LAST = (1 << 63) - 1


def stretches(data: bytes, length: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Cut the starts of all strings of ``length`` bytes into runs that share their
    lowest gram: hash of the gram, first start and number of starts."""
    for base in range(0, max(0, len(data) - length + 1), PIECE):
        grams = np.frombuffer(data[base:base + PIECE + length - 1], np.uint8).astype(np.uint64) + np.uint64(0x9E37)
        factor = 0x9E3779B97F4A7C15
        for width in (1, 2, 4, 8, 16):
            grams = grams[:-width] * np.uint64(factor) + grams[width:]
            factor = factor * factor % (1 << 64)
        grams ^= grams >> np.uint64(29)
        grams *= np.uint64(0xBF58476D1CE4E5B9)
        grams ^= grams >> np.uint64(32)
        # Ties go to the first place, which takes over the low bits.
        low = (grams & np.uint64((1 << 64) - (1 << 23))) | np.arange(len(grams), dtype=np.uint64)
        span, reach = length - GRAM + 1, 1
        while reach * 2 <= span:
            low = np.minimum(low[:-reach], low[reach:])
            reach *= 2
        if span > reach:
            low = np.minimum(low[:reach - span], low[span - reach:])
        place = (low & np.uint64((1 << 23) - 1)).astype(np.int64)
        first = np.flatnonzero(np.append(True, place[1:] != place[:-1]))
        yield grams[place[first]].view(np.int64), first + base, np.diff(np.append(first, len(place)))


def blind_trie(strings: list[bytes]) -> list[int]:
    """For every string the index of the first one equal to it.

    Inner nodes hold only the depth at which their strings part.  A string goes
    down by those bytes alone, is compared with the leaf it meets, and enters
    where the two differ.
    """
    same, root = [0], 0
    for i, s in enumerate(strings[1:], 1):
        node = root
        while type(node) is tuple:
            depth, children = node
            node = children.get(s[depth])
            if node is None:
                node = next(iter(children.values()))
        leaf = strings[node]
        if s == leaf:
            same.append(node)
            continue
        same.append(i)
        differ = int.from_bytes(s, "big") ^ int.from_bytes(leaf, "big")
        at = len(s) - (differ.bit_length() + 7) // 8
        above, node = None, root
        while type(node) is tuple and node[0] < at:
            above, node = node, node[1][s[node[0]]]
        if type(node) is tuple and node[0] == at:
            node[1][s[at]] = i
            continue
        fresh = (at, {leaf[at]: node, s[at]: i})
        if above is None:
            root = fresh
        else:
            above[1][s[above[0]]] = fresh
    return same


def first_equal(text: bytes, starts: np.ndarray, length: int) -> np.ndarray:
    """For every start the first one at which the same ``length`` bytes begin."""
    words = np.ndarray(len(text) - 7, ">u8", text, strides=(1,))
    first, tied, group = starts.copy(), np.arange(len(starts)), np.zeros(len(starts), np.int64)
    for word in range(min(SHALLOW, length // 8)):
        value = words[starts[tied] + 8 * word].astype(np.uint64)
        order = np.lexsort((tied, value, group))
        tied, value, group = tied[order], value[order], group[order]
        new = np.append(True, (value[1:] != value[:-1]) | (group[1:] != group[:-1]))[:len(tied)]
        group = np.cumsum(new)
        many = np.bincount(group)[group] > 1
        tied, group = tied[many], group[many]
    ends = np.flatnonzero(np.append(group[1:] != group[:-1], True)[:len(group)]) + 1
    begin = 0
    for end in ends.tolist():
        members = starts[tied[begin:end]]
        same = blind_trie([text[p:p + length] for p in members.tolist()])
        first[tied[begin:end]] = members[same]
        begin = end
    return first


def repeated_in(rows: pd.DataFrame, length: int) -> pd.DataFrame:
    """Parts of stretches that are repeated further up among the same rows:
    ``row``, ``start`` and ``end``."""
    rows = rows.drop_duplicates(["row", "start"]).sort_values(["doc_id", "row", "start"], ignore_index=True)
    size = rows["data"].map(len)
    whole = rows.duplicated("data")
    found = [pd.DataFrame({"row": rows["row"], "start": rows["start"], "end": rows["start"] + size})[whole]]
    rest = rows[~whole]
    rest = rest[rest.duplicated("gram", keep=False)].reset_index(drop=True)
    if len(rest):
        size = rest["data"].map(len).to_numpy()
        base = np.cumsum(size) - size
        count = size - length + 1
        owner = np.repeat(np.arange(len(rest)), count)
        starts = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + base[owner]
        again = np.flatnonzero(first_equal(b"".join(rest["data"]) + bytes(8), starts, length) != starts)
        # All strings of a stretch share its gram, so what is repeated is in one piece.
        own, first = np.unique(owner[again], return_index=True)
        last = np.append(first[1:], len(again)) - 1
        at = rest["start"].to_numpy()[own] - base[own]
        found.append(pd.DataFrame({"row": rest["row"].to_numpy()[own], "start": at + starts[again[first]],
                                   "end": at + starts[again[last]] + length}))
    return pd.concat(found, ignore_index=True)


def repeats(documents: DataFrame, length: int = 100, hot: int = HOT) -> DataFrame:
    """Repeated parts of documents with ``row``, ``doc_id`` and ``text``:
    ``row``, ``start`` and ``end`` in bytes, overlaps included."""
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for i in range(0, len(batch), 200):
                parts = [(row, *part) for row, text in batch.iloc[i:i + 200].itertuples(index=False)
                         for part in stretches((text or "").encode("utf-8", "surrogatepass"), length)]
                if parts:
                    rows, grams, starts, counts = zip(*parts, strict=True)
                    yield pd.DataFrame({"row": np.repeat(rows, [len(x) for x in grams]), "gram": np.concatenate(grams),
                                        "start": np.concatenate(starts), "width": np.concatenate(counts)})

    every = saved(documents.select("row", "text").mapInPandas(cut, "row long, gram long, start int, width int"), "stretches")
    again = every.groupBy("gram").agg(F.count("*").alias("n")).where("n > 1")
    # Each step is saved, so Spark can let go of one step's shuffles during the next.
    wanted = saved(every.join(dealt(again), "gram").groupBy("row")
                   .agg(F.collect_set(F.struct("gram", "start", "width", "n")).alias("wanted")), "recurring")
    discard(every)
    data = F.encode("text", "UTF-8")
    slices = saved(documents.join(wanted, "row").select("row", "doc_id", data.alias("bytes"), F.explode("wanted").alias("w"))
                   .select("row", "doc_id", "w.gram", "w.start", "w.n", F.substring(
                       F.col("bytes"), F.col("w.start") + 1, F.col("w.width") + length - 1).alias("data")), "slices")
    discard(wanted)

    few = slices.where(F.col("n") <= hot)
    tasks = max(1, few.count() // TASK_ROWS)
    sorted_ = (few.groupBy(F.pmod(F.xxhash64("gram"), F.lit(tasks)))
               .applyInPandas(lambda rows: repeated_in(rows, length), "row long, start int, end int"))

    # A gram found in very many places: its strings meet only with their equals.
    at = F.struct(F.coalesce("doc_id", F.lit(LAST)).alias("doc_id"), "row", "start")
    strings = (slices.where(F.col("n") > hot)
               .select("row", "doc_id", "data", F.col("start").alias("from"),
                       F.explode(F.sequence(F.lit(0), F.length("data") - length)).alias("skip"))
               .select("row", "doc_id", (F.col("from") + F.col("skip")).alias("start"),
                       F.sha2(F.substring(F.col("data"), F.col("skip") + 1, F.lit(length)), 256).alias("string")))
    first = strings.groupBy("string").agg(F.min(at).alias("first"))
    matched = (strings.join(dealt(first), "string").where(at != F.col("first"))
               .select("row", "start", (F.col("start") + length).alias("end")))
    return sorted_.union(matched)


def whole_copies(documents: DataFrame, length: int = 100) -> DataFrame:
    """Documents of at least ``length`` bytes whose whole text an earlier one has,
    as one repeated part each: ``row``, ``start`` and ``end`` in bytes."""
    at = F.struct(F.coalesce("doc_id", F.lit(LAST)).alias("doc_id"), "row")
    size = F.octet_length("text")
    digests = documents.where(size >= length).select("row", "doc_id", size.alias("end"), F.sha2("text", 256).alias("digest"))
    first = digests.groupBy("digest").agg(F.min(at).alias("first"), F.max(at).alias("last")).where("first != last")
    return (digests.join(dealt(first.drop("last")), "digest").where(F.col("row") != F.col("first.row"))
            .select("row", F.lit(0).alias("start"), "end").distinct())


def without_repeats(documents: DataFrame, length: int = 100, hot: int = HOT) -> DataFrame:
    """Remove every byte covered by a string of ``length`` bytes that also starts
    earlier: in a document with a smaller ``doc_id``, or further up in the same.

    Returns one row per input row: ``doc_id``, ``kept`` (the remaining bytes),
    ``n_bytes``, ``n_removed`` and ``n_spans``, the number of removed runs.  A null
    text is empty, documents without an id come last, and repeated rows count
    as one document.
    """
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("row", F.xxhash64("doc_id", "text"))
    # Whatever a whole copy holds, the first one has too: only that one need be searched.
    copies = saved(whole_copies(texts, length), "copies")
    fresh = texts.join(copies, "row", "left_anti")
    parts = saved(repeats(fresh, length, hot).union(copies).groupBy("row")
                  .agg(F.collect_set(F.struct("start", "end")).alias("parts")), "repeats")

    def remove(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text, found in batch.itertuples(index=False):
                data, kept, at, spans = text.encode("utf-8", "surrogatepass"), [], 0, 0
                for start, end in sorted((p["start"], p["end"]) for p in (found if found is not None else ())):
                    if start > at or not spans:
                        kept.append(data[at:start])
                        spans += 1
                    at = max(at, end)
                kept.append(data[at:])
                left = b"".join(kept)
                rows.append((doc_id, left, len(data), len(data) - len(left), spans))
            yield pd.DataFrame(rows, columns=["doc_id", "kept", "n_bytes", "n_removed", "n_spans"])

    return (texts.join(parts, "row", "left").select("doc_id", "text", "parts")
            .mapInPandas(remove, "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long"))


def run_document_remainders(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without strings of 100 bytes seen earlier."""
    return without_repeats(read(spark, folder, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
