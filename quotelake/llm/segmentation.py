"""SentencePiece encoding and decoding with the N best segmentations.

All ways to spell a text in vocabulary pieces form a lattice.  A forward
Viterbi pass finds the best score up to every position.  An A* search then
walks back from the end; as the forward scores are the exact cost of what is
left to spell, it meets complete segmentations from best to worst.
"""

from __future__ import annotations

import os
import re
from array import array
from bisect import bisect_left, insort
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from heapq import nsmallest
from itertools import accumulate, count
from math import inf
from operator import itemgetter

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.llm.common import read

#: Chunks whose segmentation a worker remembers in either of two generations.
REMEMBERED = 250_000
#: Characters of the longest chunk that is remembered.
LONGEST = 100
#: Chunks whose ``n`` best segmentations a worker remembers.
SPELLED = 20_000
#: Documents whose ids go out in one batch.
ROWS = 500
FIRST = itemgetter(0)


def chunk_pattern(pieces: Iterable[str]) -> re.Pattern:
    """Parts a text where no piece can lie across.

    No piece has a space after another character, so texts part before spaces.  They
    also part around the largest set of characters that pieces join, directly or
    through others: mostly the letters, so a word is one chunk whatever follows it.
    """
    groups: list[set[str]] = []
    for piece in sorted(pieces, key=len, reverse=True):
        joined = set(piece) - {" "}
        apart = [group for group in groups if group.isdisjoint(joined)]
        groups = [*apart, joined.union(*(group for group in groups if not group.isdisjoint(joined)))]
    letters = re.escape("".join(sorted(max(groups, key=len))))
    return re.compile(f" *[{letters}]+| *[^ {letters}]+| +")


class Pieces:
    """A vocabulary with scores.

    Spaces stand for themselves, and characters without a piece are spelled in
    byte pieces, so every text can be restored exactly.
    """

    def __init__(self, model: bytes) -> None:
        sp = sentencepiece.SentencePieceProcessor(model_proto=model)
        every = range(sp.get_piece_size())
        plain = [i for i in every if not (sp.is_byte(i) or sp.is_control(i) or sp.is_unknown(i))]
        text = {i: sp.id_to_piece(i).replace("▁", " ") for i in plain}
        self.pieces = ahocorasick.Automaton()
        for i in plain:
            self.pieces.add_word(text[i], (len(text[i]), sp.get_score(i), i))
        self.pieces.make_automaton()
        self.bytes = {int(sp.id_to_piece(i)[3:5], 16): i for i in every if sp.is_byte(i)}
        self.spelled = {i: text[i].encode() for i in plain} | {i: bytes([b]) for b, i in self.bytes.items()}
        self.chunks = chunk_pattern(text.values()).findall
        self.order = count()  # breaks ties between waiting states
        self.single = {text[i] for i in plain if len(text[i]) == 1}
        self.unknown = min(sp.get_score(i) for i in plain if len(text[i]) == 1) - 10.0

    def edges(self, text: str) -> list:
        """The lattice's edges as (last place, (size, score, piece)), in the order of their ends."""
        edges = list(self.pieces.iter(text))
        if not self.single.issuperset(text):
            edges += [(i, (1, self.unknown, None)) for i, c in enumerate(text) if c not in self.single]
            edges.sort(key=FIRST)
        return edges

    def forward(self, text: str) -> tuple[list, list[float], list]:
        """The lattice's edges, and for every position the best score up to it and
        the edge that reaches it."""
        edges = self.edges(text)
        best, via = [-inf] * (len(text) + 1), [None] * (len(text) + 1)
        best[0] = 0.0
        for last, edge in edges:
            total = best[last + 1 - edge[0]] + edge[1]
            if total > best[last + 1]:
                best[last + 1], via[last + 1] = total, edge
        return edges, best, via

    def best_two(self, text: str) -> tuple[list[int], float, float]:
        """Ids and score of the best segmentation, and the score of the next one.

        The forward pass alone is enough if it keeps the two best scores up to every
        position.  They stand at the place before it, those of the start at -1.
        """
        best, second, via = [-inf] * (len(text) + 1), [-inf] * (len(text) + 1), [None] * len(text)
        best[-1] = 0.0
        for last, edge in self.edges(text):
            size, score, _ = edge
            total = best[last - size] + score
            if total > (reached := best[last]):
                other = second[last - size] + score
                second[last] = other if other > reached else reached
                best[last], via[last] = total, edge
            elif total > second[last]:
                second[last] = total
        at, ids = len(text) - 1, []
        while at >= 0:
            size, _, piece = via[at]
            if piece is None:
                ids += [self.bytes[b] for b in reversed(text[at].encode("utf-8", "surrogatepass"))]
            else:
                ids.append(piece)
            at -= size
        ids.reverse()
        return ids, best[len(text) - 1], second[len(text) - 1]

    def n_best(self, text: str, n: int) -> list[tuple[float, list[int]]]:
        """The ``n`` best segmentations of ``text``, best first, as (score, ids)."""
        edges, best, via = self.forward(text)
        found, waiting = [], [(-best[-1], 0, len(text), 0.0, None)]
        while waiting and len(found) < n:
            _, _, at, tail, chain = waiting.pop(0)
            more = n - len(found) - 1  # no more states than that can still be needed
            del waiting[more:]
            worst = waiting[-1][0] if more and len(waiting) == more else inf
            while at:  # follow the best edge back, leave the others waiting
                taken = via[at]
                if more:
                    for _, edge in edges[bisect_left(edges, (at - 1,)):bisect_left(edges, (at,))]:
                        if edge is not taken and (loss := -best[at - edge[0]] - edge[1] - tail) < worst:
                            insort(waiting, (loss, next(self.order), at - edge[0], tail + edge[1], (edge[2], at, chain)))
                            del waiting[more:]
                            if len(waiting) == more:
                                worst = waiting[-1][0]
                size, score, piece = taken
                tail, chain, at = tail + score, (piece, at, chain), at - size
            ids = []
            while chain:
                piece, end, chain = chain
                ids += [piece] if piece is not None else [
                    self.bytes[b] for b in text[end - 1].encode("utf-8", "surrogatepass")]
            found.append((tail, ids))
        return found

    def decode(self, ids: np.ndarray) -> str:
        """The text that was encoded."""
        return b"".join(map(self.spelled.__getitem__, ids.tolist())).decode("utf-8", "surrogatepass")[1:]


class Encoder(dict):
    """Encodes whole texts, remembering the segmentation of recent chunks as
    (ids in bytes, best score, loss of the runner-up)."""

    def __init__(self, pieces: Pieces, n: int) -> None:
        self.pieces, self.n, self.older = pieces, n, {}
        self.lost: set[str] = set()  # chunks that some segmentation doesn't give back
        self.spelled = lru_cache(SPELLED)(self.spell)

    def spell(self, chunk: str, n: int) -> list[tuple[float, bytes]]:
        """Losses against the best and ids of the ``n`` best segmentations of a chunk."""
        found = self.pieces.n_best(chunk, n)
        return [(found[0][0] - score, self.packed(chunk, ids)) for score, ids in found]

    def packed(self, chunk: str, ids: list[int]) -> bytes:
        """Ids in bytes, after a check that they spell the chunk.  A text is restored
        if its chunks are, so each needs decoding only once."""
        if b"".join(map(self.pieces.spelled.__getitem__, ids)) != chunk.encode("utf-8", "surrogatepass"):
            self.lost.add(chunk)
        return array("i", ids).tobytes()

    def restores(self, text: str) -> bool:
        """Whether all segmentations of an encoded text spell it."""
        return not self.lost or self.lost.isdisjoint(self.pieces.chunks(" " + text))

    def __missing__(self, chunk: str) -> tuple[bytes, float, float]:
        entry = self.older.get(chunk)
        if entry is None:
            ids, score, runner_up = self.pieces.best_two(chunk)
            entry = (self.packed(chunk, ids), score, score - runner_up)
        if len(chunk) > LONGEST:
            return entry
        if len(self) >= REMEMBERED:
            self.older = dict(self)
            self.clear()
        self[chunk] = entry
        return entry

    def encode(self, text: str) -> tuple[list[np.ndarray], list[float]]:
        """Piece ids of the ``n`` best segmentations of a text, and their scores.

        A space is put in front, as in training.  Chunks are segmented apart, and
        the ``n`` best segmentations of the text differ from its best one only in
        the ``n - 1`` chunks whose runner-up loses least.  Only those are searched
        further, each one less deep than the one before, whose runner-up comes first.
        """
        chunks = self.pieces.chunks(" " + text)
        parts, scores, losses = zip(*[self[chunk] for chunk in chunks])
        options = [(0.0, ())]
        for before, place in enumerate(nsmallest(self.n - 1, range(len(parts)), key=losses.__getitem__)):
            if len(options) == self.n and losses[place] > options[-1][0]:
                break  # any change here or further on loses more than those found
            ranks = self.spelled(chunks[place], self.n - before)
            totals = sorted([a + b for a, _ in options for b, _ in ranks])
            most = totals[min(self.n, len(totals)) - 1]
            options = sorted([(a + b, (*changed, (place, ids)) if rank else changed)
                              for a, changed in options for rank, (b, ids) in enumerate(ranks) if a + b <= most])[:self.n]
        best, total = b"".join(parts), sum(scores)
        ends, found = list(accumulate(map(len, parts))), []
        for _, changed in options:
            pieces, at = [], 0
            for place, ids in sorted(changed):
                pieces += [best[at:ends[place] - len(parts[place])], ids]
                at = ends[place]
            found.append(np.frombuffer(b"".join([*pieces, best[at:]]), np.int32))
        return found, [total - loss for loss, _ in options]


@lru_cache(1)
def worker_encoder(model: bytes, n: int) -> Encoder:
    """The encoder of a worker process, so that its tasks share what it remembers."""
    return Encoder(Pieces(model), n)


#: Columns that ``encoder`` makes of a text.
ENCODED = "ids array<int>, scores array<double>, restored boolean, others array<array<int>>"


def encoder(model: bytes, n: int) -> Callable[[pa.Array], pa.StructArray]:
    """A function that encodes an array of texts.  The model is loaded at a worker's first call."""

    def of(texts: pa.Array) -> pa.StructArray:
        encoder = worker_encoder(model, n)
        # All ids of a batch go to one buffer, which Arrow takes as it is.
        ids, ends, scores, same = array("i"), array("i", [0]), [], []
        others, other_ends, groups = array("i"), array("i", [0]), array("i", [0])
        for value in texts:
            text = value.as_py() or ""
            found, best = encoder.encode(text)
            ids.frombytes(found[0].tobytes())
            ends.append(len(ids))
            for other in found[1:]:
                others.frombytes(other.tobytes())
                other_ends.append(len(others))
            groups.append(len(other_ends) - 1)
            scores.append(best)
            same.append(encoder.restores(text))
        lists = pa.ListArray.from_arrays(np.asarray(ends), np.asarray(ids))
        more = pa.ListArray.from_arrays(np.asarray(groups), pa.ListArray.from_arrays(np.asarray(other_ends), np.asarray(others)))
        return pa.StructArray.from_arrays([lists, pa.array(scores, pa.list_(pa.float64())), pa.array(same, pa.bool_()), more],
                                          ["ids", "scores", "restored", "others"])

    return of


def decoded(ids: Column, model: bytes) -> Column:
    """Text of a column of piece ids; null for null."""
    loaded: list[Pieces] = []

    def of(rows: pd.Series) -> pd.Series:
        if not loaded:
            loaded.append(Pieces(model))
        return pd.Series([None if x is None else loaded[0].decode(np.asarray(x)) for x in rows], dtype=object)

    return F.pandas_udf(of, "string")(ids)


def model_bytes(path: str | None = None) -> bytes:
    """Contents of a model file; by default the piece vocabulary in ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return f.read()


def encode_documents(documents: DataFrame, model: bytes, n: int = 2) -> DataFrame:
    """Encode the ``text`` of every document with a SentencePiece model given as
    its file's bytes.

    Returns ``doc_id``, piece ``ids`` of the best segmentation, their number
    ``n_pieces``, the ``scores`` of the ``n`` best (fewer if there are fewer), the
    ids of the ``others`` in the same order, and ``restored``: whether decoding each
    of them gives the text back.  A null text is encoded as an empty one, which is a
    single space piece.
    """
    encode = encoder(model, n)

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS):  # ids of many segmentations take much memory
                part = batch.slice(start, ROWS)
                yield pa.RecordBatch.from_arrays([part.column(0), *encode(part.column(1)).flatten()],
                                                 ["doc_id", "ids", "scores", "restored", "others"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(of, f"doc_id {kind}, {ENCODED}").select(
        "doc_id", F.size("ids").alias("n_pieces"), "scores", "restored", "ids", "others")


def run_document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document, with ids and scores of its ten best segmentations."""
    return encode_documents(read(spark, folder, "documents"), model_bytes(), n=10)
