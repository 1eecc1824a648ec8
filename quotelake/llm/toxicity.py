"""Toxicity by multiple-instance learning.

Labels mark whole documents, but a few sentences make a document toxic.  Each
sentence gets a probability from its words; a document is toxic if at least
one sentence is, so its score combines them by noisy-or:
``1 - prod(1 - p_sentence)``.  Weights are fitted to document labels through
that formula, after which the sentence probabilities locate the offence.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.llm.common import read, saved

SENTENCE = re.compile(r"[^.!?\n]+")
WORD = re.compile(r"\w+")
STEM = 5


def features(sentence: str) -> list[str]:
    """The distinct words of a sentence and the stems of its longer ones, in order."""
    words = WORD.findall(sentence.lower())
    return list(dict.fromkeys(words + [w[:STEM] + "*" for w in words if len(w) > STEM]))


@dataclass(frozen=True)
class ToxicityModel:
    """Word weights and the bias of a sentence without known words."""
    weights: dict[str, float]
    bias: float

    def sentences(self, text: str | None) -> list[tuple[int, int, float]]:
        """Start, end and log-odds of every sentence holding a known word."""
        weight, found = self.weights.get, []
        for m in SENTENCE.finditer(text or ""):
            known = [w for x in features(m.group()) if (w := weight(x)) is not None]
            if known:
                found.append((m.start(), m.end(), self.bias + sum(known)))
        return found


def fit_toxicity(texts: DataFrame, marks: DataFrame, per_class: int = 4000, n_words: int = 5000,
                 steps: int = 400, l2: float = 1e-5) -> ToxicityModel:
    """Fit a model to ``texts`` (``id``, ``text``) and their ``marks`` (``id``, ``toxic``, 0 or 1).

    The fit sees about ``per_class`` examples of each label, those with the
    lowest hash of the id, weighted back to the true share of the labels.  They
    are drawn from ids and labels alone, so only their texts are fetched.  Words
    are ranked by how far their document share differs between the labels, and
    at most ``n_words`` get weights.  Rows with a null label are left out, a
    null text is empty; without toxic examples every score is near zero.
    """
    known = (marks.where("toxic in (0, 1)").select("id", "toxic").distinct().join(texts.select("id"), "id")
             .withColumn("draw", F.xxhash64("id")))
    totals = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    if not totals.get(1):
        return ToxicityModel({}, -20.0)
    drawn = [known.where(F.col("toxic") == label).select("id", "toxic", "draw").distinct().orderBy("draw").limit(per_class)
             for label in totals]
    chosen = reduce(DataFrame.union, drawn).select("id", "toxic")
    rows = texts.select("id", "text").join(F.broadcast(chosen), "id").select(F.coalesce("text", F.lit("")).alias("text"), "toxic")
    return noisy_or_fit(saved(rows, "examples").toLocalIterator(), totals, n_words, steps, l2)


def noisy_or_fit(rows: Iterable[tuple[str, int]], totals: dict[int, int], n_words: int, steps: int,
                 l2: float, leak: float = 0.01, least_pull: float = 2.0) -> ToxicityModel:
    """Fit word weights to (text, label) rows by gradient descent on the noisy-or
    likelihood; ``totals`` are the label counts the rows stand for.  ``leak`` is
    the chance that a document is labelled toxic for no sentence of its own, so
    stray labels don't put weight on harmless words; those whose share differs
    by less than ``least_pull`` standard errors get none."""
    ids: dict[str, int] = {}
    words, sentences, doc_of, labels = array("i"), array("i"), array("i"), array("d")
    for d, (text, label) in enumerate(rows):
        labels.append(label)
        for sentence in SENTENCE.findall(text):
            known = [ids.setdefault(w, len(ids)) for w in features(sentence)]
            words.extend(known)
            sentences.extend([len(doc_of)] * len(known))
            doc_of.append(d)
    words, sentences, doc_of = (np.array(x, np.int64) for x in (words, sentences, doc_of))
    y = np.array(labels)
    n = np.array([max(1, len(y) - y.sum()), y.sum()])

    # Documents of either label that hold a word, and how far the two shares differ.
    held = np.unique(words * len(y) + doc_of[sentences])
    seen = [np.bincount(held[y[held % len(y)] == label] // len(y), minlength=len(ids)) for label in (0, 1)]
    clean, toxic = seen[0] / n[0], seen[1] / n[1]
    pull = np.abs(toxic - clean) / np.sqrt((toxic + clean) * (1 / n[0] + 1 / n[1]))
    chosen = np.argsort(-pull, kind="stable")[:n_words]
    chosen = chosen[pull[chosen] >= least_pull]
    place = np.full(len(ids), -1)
    place[chosen] = np.arange(len(chosen))

    # As in scoring, sentences without a chosen word are left out; a text of none but those has the bias.
    kept = place[words] >= 0
    active, of_sentence = np.unique(sentences[kept], return_inverse=True)
    of_word, of_doc = place[words[kept]], doc_of[active]
    plain = np.bincount(of_doc, minlength=len(y)) == 0
    weight = np.where(y == 1, totals[1] / n[1], totals.get(0, 0) / n[0])
    weight /= weight.sum()
    theta = np.zeros(len(chosen) + 1)
    theta[-1] = -4.0
    m, v = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, steps + 1):
        w, b = theta[:-1], theta[-1]
        z = b + np.bincount(of_sentence, w[of_word], len(of_doc))
        # -log(1 - p) of a document is the sum of softplus(z) over its sentences
        total = np.bincount(of_doc, np.logaddexp(0, z), len(y)) + plain * np.logaddexp(0, b) + leak
        slope = weight * ((1 - y) - y / np.expm1(np.minimum(total, 50)))
        by_sentence = slope[of_doc] / (1 + np.exp(-z))
        grad = np.append(np.bincount(of_word, by_sentence[of_sentence], len(w)) + l2 * w,
                         by_sentence.sum() + (slope * plain).sum() / (1 + np.exp(-b)))
        m, v = 0.9 * m + 0.1 * grad, 0.999 * v + 0.001 * grad**2
        theta -= 0.1 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    names = list(ids)
    return ToxicityModel({names[i]: float(x) for i, x in zip(chosen, theta, strict=False)}, float(theta[-1]))


def toxicity(text: Column, model: ToxicityModel, offending: float = 0.5) -> Column:
    """Score a text column: ``struct<score, sentences: array<struct<start, end, score>>>``.

    ``sentences`` lists those of at least ``offending`` probability by character
    position.  Null and empty texts score as a text without known words.
    """
    def score(texts: pd.Series) -> pd.DataFrame:
        scores, places = [], []
        for text in texts:
            found = model.sentences(text)
            logits = np.array([z for _, _, z in found] or [model.bias])
            scores.append(float(-np.expm1(-np.logaddexp(0, logits).sum())))
            places.append([{"start": a, "end": b, "score": float(1 / (1 + np.exp(-z)))}
                           for a, b, z in found if 1 / (1 + np.exp(-z)) >= offending])
        return pd.DataFrame({"score": scores, "sentences": places})

    return F.pandas_udf(score, "score double, sentences array<struct<start:int,end:int,score:double>>")(text)


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept out of training: a third of ids, by checksum."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def training(documents: DataFrame, labels: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Texts and labels by ``id``, without those held out."""
    texts, marks = (x.where(~held_out(F.col("doc_id"))).withColumnRenamed("doc_id", "id") for x in (documents, labels))
    return texts.select("id", "text"), marks.select("id", "toxic")


def run_document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document; a score of 0.7 or more predicts toxic."""
    documents = read(spark, folder, "documents")
    model = fit_toxicity(*training(documents, read(spark, folder, "labels")))
    scored = documents.select("doc_id", toxicity(F.col("text"), model).alias("t"))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("t.score").alias("score"),
                         (F.col("t.score") >= 0.7).cast("int").alias("predicted"), F.col("t.sentences").alias("sentences"))
