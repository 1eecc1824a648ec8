"""Prepare a document corpus for language-model training.

Toxic documents go, one document of every near-duplicate group stays,
documents with benchmark passages go, live secrets are masked, and what is
left is encoded in SentencePiece ids.  Every stage is written as Parquet in
the shared folder before the next one reads it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.llm import decontamination, secrets, segmentation, simhash, toxicity
from quotelake.llm.common import read, saved


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that score 0.7 or more for toxicity."""
    model = toxicity.fit_toxicity(*toxicity.training(docs, read(spark, sf_dir, "labels")))
    return docs.where(toxicity.toxicity(F.col("text"), model)["score"] < 0.7)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group linked by SimHash (three words, two bits)."""
    return simhash.one_of_each(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item, small edits included."""
    return decontamination.clean_of(docs, read(spark, sf_dir, "benchmark"))


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask live-looking secrets in the texts."""
    return secrets.redact_secrets(docs)


def as_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode every text in SentencePiece ids."""
    return segmentation.encode_documents(docs, segmentation.model_bytes())


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", without_toxic),
    ("near copies", without_near_copies),
    ("benchmark passages", without_benchmarks),
    ("secrets", without_secrets),
    ("pieces", as_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
