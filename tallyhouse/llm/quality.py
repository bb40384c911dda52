"""Text quality by positive-unlabelled learning.

Only documents known to be good are trusted; the rest of the web text is unlabelled. The model is a
logistic one over measures of style and repetition that hold in any language, and over the shares of
hashed words and three-byte runs in a text, which tell its wording and spelling. It minimises the
unbiased risk that follows from the two samples and the share of good documents, with the part of the
risk that stands for bad documents kept from falling below zero.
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
from tallyhouse.llm.wavelet import encoder
from tallyhouse.llm.words import Words, hash_runs, mix, text_bytes
from tallyhouse.session import settle

_UPPER = np.zeros(256, bool)
_UPPER[65:91] = True
_DIGIT = np.zeros(256, bool)
_DIGIT[48:58] = True
_SYMBOL = np.array([32 < i < 127 and not chr(i).isalnum() and chr(i) not in ".,;:'\"-()?" for i in range(256)])


@dataclass(frozen=True)
class Settings:
    rows: int = 20_000  #: labelled, and unlabelled, documents to learn from, at most
    steps: int = 1500
    batch: int = 128  #: documents of each sample that a step looks at
    rate: float = 0.05
    l2: float = 1e-4


#: Words and runs of bytes are hashed into this many weights.
HASHED = 1 << 16
_RUN = 5
#: The features of the sample reach the driver in so many parts.
_FETCHES = 8
#: Bytes, or words, whose hashes are held at once. A text takes about 20 bytes of memory per byte beside them.
_BLOCK = 1 << 19


@dataclass(frozen=True)
class Features:
    """Measures of each text, and its hashed words and byte runs with their shares."""

    style: np.ndarray
    hashed: np.ndarray  #: uint16, grouped by text
    shares: np.ndarray
    at: np.ndarray  #: where each text's hashed features begin; one entry more than there are texts

    def part(self, first: int, last: int) -> Features:
        low, high = self.at[first], self.at[last]
        return Features(self.style[first:last], self.hashed[low:high], self.shares[low:high],
                        self.at[first : last + 1] - low)


def _repeated(keys: np.ndarray, texts: np.ndarray, n: int) -> np.ndarray:
    """Share of each text's keys that the text holds more than once, not counting the first."""
    kept = np.unique(mix(texts.astype(np.uint64) + np.uint64(1)) ^ keys, return_index=True)[1]
    return 1 - np.bincount(texts[kept], minlength=n) / np.maximum(np.bincount(texts, minlength=n), 1)


def style(raw: np.ndarray, at: np.ndarray, words: Words) -> np.ndarray:
    """Measures of each text, between 0 and 1, and their square roots.

    Shares of capitals, digits and unusual symbols in its bytes; of words without a letter, words
    that repeat the word before, and words that end in an unusual symbol. An empty text has zeros and
    a measure of its own. Then shares of words, and of runs of five words, that came before anywhere in
    the text, its length and that of its words.
    """
    n = len(at) - 1
    size = np.maximum(np.diff(at), 1)
    counts = np.bincount(words.texts, minlength=n)

    def of_bytes(kind: np.ndarray) -> np.ndarray:
        sums = np.add.reduceat(np.append(kind[raw], False), at[:-1], dtype=np.int64) if n else np.zeros(0)
        return np.where(np.diff(at) > 0, sums, 0) / size

    def of_words(kind: np.ndarray) -> np.ndarray:
        return np.bincount(words.texts[kind], minlength=n) / np.maximum(counts, 1)

    h = words.hashes
    again = np.zeros(len(h), bool)
    again[1:] = (h[1:] == h[:-1]) & (words.texts[1:] == words.texts[:-1])
    last = raw[at[words.texts] + words.ends - 1] if len(again) else np.zeros(0, np.uint8)
    alone = (words.ends - words.starts == 1) & _SYMBOL[last]
    runs = np.zeros(max(len(h) - _RUN + 1, 0), np.uint64)
    for i in range(_RUN if len(runs) else 0):
        runs = mix(runs + h[i : i + len(runs)])
    whole = words.texts[: len(runs)] == words.texts[len(h) - len(runs) :]
    measures = [of_bytes(_UPPER), of_bytes(_DIGIT), of_bytes(_SYMBOL), of_words(alone), of_words(again),
                of_words(_SYMBOL[last]), (counts == 0).astype(float), _repeated(h, words.texts, n),
                _repeated(runs[whole], words.texts[: len(runs)][whole], n), np.log2(size) / 32,
                np.log2(np.maximum(size / np.maximum(counts, 1), 1)) / 32]
    return np.column_stack([*measures, *map(np.sqrt, measures)])


def _hashed(raw: np.ndarray, at: np.ndarray, words: Words) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Hashes of every word and of every three-byte run of all texts, a block at a time.

    With each block come the text of each of its hashes, and how much one counts in each text: the words of a
    text together count 1, and so do its runs.
    """
    n = len(at) - 1
    share = 1 / np.bincount(words.texts, minlength=n).clip(1)
    for low in range(0, len(words.hashes), _BLOCK):
        part = slice(low, low + _BLOCK)
        yield (words.hashes[part] >> np.uint64(48)).astype(np.uint16), words.texts[part], share
    share = 1 / (np.diff(at) - 2).clip(1)
    for low in range(0, len(raw) - 2, _BLOCK):
        b = raw[low : low + _BLOCK + 2].astype(np.uint32)
        texts = np.repeat(np.arange(n), np.diff(at.clip(low, low + len(b))))
        whole = texts[:-2] == texts[2:]
        runs = (b[:-2] << np.uint32(16) | b[1:-1] << np.uint32(8) | b[2:])[whole] * np.uint32(0x9E3779B1)
        yield (runs >> np.uint32(16)).astype(np.uint16), texts[:-2][whole], share


def features(column: pa.Array) -> Features:
    """What the model learns from; a text's words have shares that add up to 1, and so do its byte runs."""
    raw, at = text_bytes(column)
    words = hash_runs(raw, at)
    found = [(np.zeros(0, np.int64), np.zeros(0))]
    for hashes, texts, share in _hashed(raw, at, words):
        keys, count = np.unique(texts.astype(np.int64) << 16 | hashes, return_counts=True)
        found.append((keys, count * share[keys >> 16]))
    keys, place = np.unique(np.concatenate([k for k, _ in found]), return_inverse=True)
    return Features(style(raw, at, words), (keys & 0xFFFF).astype(np.uint16),
                    np.bincount(place, np.concatenate([x for _, x in found]), len(keys)).astype(np.float32),
                    np.searchsorted(keys, np.arange(len(at)) << 16))


@dataclass(frozen=True)
class Model:
    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    hashed: np.ndarray
    bias: float

    def scores(self, column: pa.Array) -> np.ndarray:
        raw, at = text_bytes(column)
        words = hash_runs(raw, at)
        z = (style(raw, at, words) - self.mean) / self.scale @ self.weights + self.bias
        for hashes, texts, share in _hashed(raw, at, words):
            z += np.bincount(texts, self.hashed[hashes], len(z)) * share
        return _logistic(z)


def _logistic(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def train(good: Features, unlabelled: Features, prior: float, settings: Settings = Settings()) -> Model:
    """Minimise prior * loss(good as good) + max(0, loss(unlabelled as bad) - prior * loss(good as bad)).

    Where the second part would fall below zero, a step makes it larger instead. Steps take both samples
    in turn, a batch at a time.
    """
    width = unlabelled.style.shape[1]
    if len(good.at) < 2 or len(unlabelled.at) < 2:
        return Model(np.zeros(width), np.ones(width), np.zeros(width), np.zeros(HASHED), 0.0)
    mean, scale = unlabelled.style.mean(axis=0), unlabelled.style.std(axis=0) + 1e-3
    w, first, second = (np.zeros(width + HASHED + 1) for _ in range(3))

    def batch(x: Features, step: int) -> tuple[Features, np.ndarray, np.ndarray, np.ndarray]:
        rows = len(x.at) - 1
        edges = np.linspace(0, rows, -(-rows // settings.batch) + 1).astype(int)
        k = step % (len(edges) - 1)
        x = x.part(edges[k], edges[k + 1])
        of = np.repeat(np.arange(len(x.style)), np.diff(x.at))
        dense = (x.style - mean) / scale
        z = dense @ w[:width] + np.bincount(of, w[width:-1][x.hashed] * x.shares, len(dense)) + w[-1]
        return x, of, dense, _logistic(z)

    def gradient(x: Features, of: np.ndarray, dense: np.ndarray, slope: np.ndarray) -> np.ndarray:
        return np.concatenate([slope @ dense, np.bincount(x.hashed, slope[of] * x.shares, HASHED), [slope.sum()]]) / len(slope)

    for step in range(1, settings.steps + 1):
        *p, a = batch(good, step)
        *u, b = batch(unlabelled, step)
        risk = -np.log(1 - b + 1e-12).mean() + prior * np.log(1 - a + 1e-12).mean()
        if risk >= 0:
            g = gradient(*u, b) - prior * gradient(*p, np.ones(len(a)))
        else:
            g = prior * gradient(*p, a) - gradient(*u, b)
        g[:-1] += settings.l2 * w[:-1]
        first, second = 0.9 * first + 0.1 * g, 0.999 * second + 0.001 * g * g
        w = w - settings.rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return Model(mean, scale, w[:width], w[width:-1], float(w[-1]))


def _measured(rows: DataFrame, kept: str) -> tuple[Features, np.ndarray]:
    """Features and the ``kept`` column of a bounded number of rows, measured on the executors."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder.cache_clear()  # as in ``quality``
        for batch in pieces(batches, 0, 2 << 20):
            x = features(batch.column(0))
            at = pa.array(x.at, pa.int32())
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(x.style), pa.list_(pa.float64())), pa.ListArray.from_arrays(at, pa.array(x.hashed.view(np.int16))),
                 pa.ListArray.from_arrays(at, pa.array(x.shares)), batch.column(1), batch.column(2)],
                names=["style", "hashed", "shares", "kept", "at"])

    found = settle(rows.select("text", F.col(kept).cast("int"), F.xxhash64("text")).mapInArrow(
        run, "style array<double>, hashed array<short>, shares array<float>, kept int, at long"), "features")
    columns: list[list[np.ndarray]] = [[] for _ in range(5)]
    for k in range(_FETCHES):
        part = found.where(F.pmod("at", F.lit(_FETCHES)) == k).toArrow().sort_by([("at", "ascending"), ("kept", "ascending")])
        for b in part.to_batches():
            for column, values in zip(columns, (b["style"].flatten(), b["hashed"].flatten(), b["shares"].flatten(),
                                                b["hashed"].value_lengths(), b["kept"])):
                column.append(values.to_numpy())
        del part
        pa.default_memory_pool().release_unused()
    if not sum(map(len, columns[-1])):
        return features(pa.array([], pa.string())), np.zeros(0)
    # Each column's parts are let go once they are joined, so that the sample isn't held twice.
    style, hashed, shares, lengths, marks = (np.concatenate(columns.pop(0)) for _ in range(5))
    hashed = hashed.view(np.uint16)
    return Features(style.reshape(len(lengths), -1), hashed, shares, np.append(0, np.cumsum(lengths))), marks


def fit(labelled: DataFrame, unlabelled: DataFrame, settings: Settings = Settings()) -> Model:
    """Learn from the rows of ``labelled`` (``text``, ``label``) marked 1 and from ``unlabelled`` (``text``).

    The labels' mean estimates the share of good documents. Rows marked 0 serve for nothing else.
    """
    share = labelled.agg(F.avg("label")).first()[0]
    good, _ = _measured(labelled.where("label = 1"), "label")
    others, _ = _measured(unlabelled.withColumn("one", F.lit(1)), "one")
    return train(good, others, 0.5 if share is None else float(share), settings)


def quality(documents: DataFrame, model: Model, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``id`` and ``score`` (0 to 1) of every row; null texts count as empty."""
    schema = documents.select(id).withColumn("score", F.lit(0.0)).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder.cache_clear()  # the process may have encoded texts before: its words aren't needed any more
        for batch in pieces(batches, 1, 2 << 20):
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(model.scores(batch.column(1)))],
                                             names=[id, "score"])

    return documents.select(id, text).mapInArrow(run, schema)


def fit_on_tables(documents: DataFrame, labels: DataFrame, settings: Settings = Settings()) -> Model:
    """Learn from labels and documents outside the held-out fifth of ids."""
    learn = fold(F.col("_id"), 5) != 0
    web = documents.select(F.col("doc_id").alias("_id"), "text").where(learn)
    # About as many rows as may be taken, and of them those with the smallest hashes.
    some = web.where(F.pmod(F.xxhash64("_id"), F.lit(max(1, -(-documents.count() // settings.rows)))) == 0)
    some = some.select("text", F.xxhash64("_id", F.lit(1)).alias("_at")).orderBy("_at").limit(settings.rows)
    return fit(training_rows(documents, labels, "quality", learn, settings.rows), some, settings)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of all documents; a fifth of the ids is held out of learning."""
    documents = table(spark, folder, "documents")
    model = fit_on_tables(documents, table(spark, folder, "labels"))
    return quality(documents, model).select(
        "doc_id", (fold(F.col("doc_id"), 5) == 0).alias("held_out"), "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"))
