"""Toxicity scores: FTRL-proximal logistic regression over hashed words, word pairs and skip-grams.

Every feature has a learning rate of its own, and the L1 term leaves only weights that earn their
place, so the model is a few thousand numbers that are broadcast to score every document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.frames import fold, pieces, table
from tallyhouse.llm.labelled import training_rows
from tallyhouse.llm.words import NOT_ALPHANUMERIC, hash_words, mix


@dataclass(frozen=True)
class Settings:
    bits: int = 20  #: features are hashed into 2 ** bits weights
    rows: int = 20_000  #: labelled documents to learn from, at most
    passes: int = 3
    alpha: float = 3.0
    beta: float = 1.0
    l1: float = 6.0
    l2: float = 0.0


def text_features(column: pa.Array, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct features of each text of a batch: their numbers, and where each text's begin.

    Features are words, pairs of neighbours and pairs with one word between.
    """
    words = hash_words(column, NOT_ALPHANUMERIC)
    h, t = words.hashes, words.texts
    found, texts = [h], [t]
    for gap in (1, 2):
        same = t[gap:] == t[:-gap]
        found.append(mix(h[:-gap] * np.uint64(2 * gap + 1) + h[gap:])[same])
        texts.append(t[gap:][same])
    features = np.concatenate(found) >> np.uint64(64 - bits)
    keys = np.unique(np.concatenate(texts).astype(np.uint64) << np.uint64(bits) | features)
    at = np.searchsorted(keys, np.arange(words.count + 1, dtype=np.uint64) << np.uint64(bits))
    return (keys & np.uint64((1 << bits) - 1)).astype(np.int64), at


def train(rows: list[tuple[np.ndarray, int]], settings: Settings) -> np.ndarray:
    """Weights (the last is the bias) learnt from each row's features and label in turn.

    The bias is set as if both labels were equally common, so that 0.5 parts them.
    """
    n = np.zeros((1 << settings.bits) + 1)
    z = np.zeros_like(n)

    def weights(i: np.ndarray) -> np.ndarray:
        strong = np.sign(z[i]) * np.maximum(np.abs(z[i]) - settings.l1, 0)
        return -strong / ((settings.beta + np.sqrt(n[i])) / settings.alpha + settings.l2)

    for _ in range(settings.passes):
        for features, label in rows:
            i = np.append(features, len(n) - 1)
            w = weights(i)
            g = 1 / (1 + np.exp(-np.clip(w.sum(), -30, 30))) - label
            z[i] += g - (np.sqrt(n[i] + g * g) - np.sqrt(n[i])) / settings.alpha * w
            n[i] += g * g
    learnt = weights(np.arange(len(n))).astype(np.float32)
    toxic = sum(label for _, label in rows)
    if 0 < toxic < len(rows):
        learnt[-1] += np.log((len(rows) - toxic) / toxic)
    return learnt


def fit(examples: DataFrame, settings: Settings = Settings()) -> np.ndarray:
    """Learn from ``text`` and ``label`` (0 or 1); features are taken on the executors.

    Without examples every score is one half.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, 0):
            features, at = text_features(batch.column(0), settings.bits)
            lists = pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(features, pa.int32()))
            yield pa.RecordBatch.from_arrays([batch.column(1), lists, batch.column(2)],
                                             names=["label", "features", "at"])

    rows = (examples.select("text", F.col("label").cast("int"), F.xxhash64("text").alias("at"))
                    .mapInArrow(run, "label int, features array<int>, at long").toArrow()
                    .sort_by([("at", "ascending"), ("label", "ascending")]))
    return train([(np.asarray(f.values, np.int64), y) for f, y in
                  zip(rows["features"], rows["label"].to_pylist())], settings)


def toxicity(documents: DataFrame, weights: np.ndarray, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``id`` and ``score`` (0 to 1) of every row; null and empty texts get the bias alone."""
    schema = documents.select(id).withColumn("score", F.lit(0.0)).schema
    shared = documents.sparkSession.sparkContext.broadcast(weights)
    bits = (len(weights) - 1).bit_length() - 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        w = shared.value
        for batch in pieces(batches, 1):
            features, at = text_features(batch.column(1), bits)
            sums = np.append(0.0, np.cumsum(w[features], dtype=np.float64))
            score = 1 / (1 + np.exp(-np.clip(sums[at[1:]] - sums[at[:-1]] + w[-1], -30, 30)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(score)], names=[id, "score"])

    return documents.select(id, text).mapInArrow(run, schema)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of all documents; a third of the ids is held out of learning."""
    documents = table(spark, folder, "documents")
    examples = training_rows(documents, table(spark, folder, "labels"), "toxic", fold(F.col("_id"), 3) != 1,
                             Settings.rows)
    return toxicity(documents, fit(examples)).select(
        "doc_id", (fold(F.col("doc_id"), 3) == 1).alias("held_out"), "score",
        (F.col("score") >= 0.7).cast("int").alias("predicted"))
