"""Finding benchmark passages in documents by a prefix-filtered set join.

Each benchmark window is a set of words that a document must contain whole, so a prefix of one word
is enough to find it: the word that is rarest in the documents. Where a document has that word, its
place in the window says where the window would have to begin and end; the words between are then
compared one by one.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.frames import pieces, table
from tallyhouse.llm.words import NOT_ALPHANUMERIC, hash_words
from tallyhouse.session import settle

#: Benchmark windows, and distinct benchmark words, that are broadcast at once.
WINDOWS_AT_ONCE = 200_000
_SPAN = "array<struct<start:long,end:long>>"


def benchmark_windows(benchmark: DataFrame, window: int = 10, id: str = "item_id",
                      text: str = "text") -> DataFrame:
    """``item`` (the id as a string) and ``words`` (their hashes) of each distinct window.

    An item of fewer words than a window is one window; items without words or id have none.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, 1):
            found = hash_words(batch.column(1), NOT_ALPHANUMERIC)
            values, at = found.hashes.view(np.int64), found.bounds()
            items, runs = [], []
            for i, item in enumerate(batch.column(0).to_pylist()):
                words = values[at[i] : at[i + 1]]
                for start in range(max(1, len(words) - window + 1) if len(words) else 0):
                    items.append(item)
                    runs.append(words[start : start + window])
            yield pa.RecordBatch.from_arrays(
                [pa.array(items, pa.string()), pa.array(runs, pa.list_(pa.int64()))], names=["item", "words"])

    return (benchmark.where(F.col(id).isNotNull()).select(F.col(id).cast("string"), text)
                     .mapInArrow(run, "item string, words array<long>").distinct())


def word_counts(documents: DataFrame, text: str, wanted: np.ndarray) -> dict[int, int]:
    """How often each of the ``wanted`` word hashes (sorted) comes in all documents."""
    words = documents.sparkSession.sparkContext.broadcast(wanted)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(words.value), np.int64)
        for batch in pieces(batches, 0):
            hashes = hash_words(batch.column(0), NOT_ALPHANUMERIC).hashes.view(np.int64)
            place = np.searchsorted(words.value, hashes).clip(max=len(words.value) - 1)
            total += np.bincount(place[words.value[place] == hashes], minlength=len(total))
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(words.value[some]), pa.array(total[some])],
                                         names=["word", "n"])

    counted = documents.select(text).mapInArrow(run, "word long, n long").groupBy("word").agg(F.sum("n"))
    return {word: n for word, n in counted.collect()}


class WindowIndex:
    """Windows by their rarest word, ready to be looked up for a batch of texts."""

    def __init__(self, items: list[str], runs: list[list[int]], counts: dict[int, int]):
        self.items = items
        self.sizes = np.array([len(r) for r in runs], np.int64)
        self.words = np.zeros((len(runs), max(map(len, runs), default=1)), np.int64)
        anchors, self.places = np.zeros(len(runs), np.int64), np.zeros(len(runs), np.int64)
        for i, run in enumerate(runs):
            self.words[i, : len(run)] = run
            self.places[i] = min(range(len(run)), key=lambda j: (counts.get(run[j], 0), run[j], j))
            anchors[i] = run[self.places[i]]
        self.order = np.argsort(anchors, kind="stable")
        self.anchors = anchors[self.order]

    def matches(self, hashes: np.ndarray, begin: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Windows found and the words they start at; begin and end bound each word's text."""
        low = np.searchsorted(self.anchors, hashes, "left")
        hit = np.flatnonzero(self.anchors[low.clip(max=len(self.anchors) - 1)] == hashes)
        low = low[hit]
        many = np.searchsorted(self.anchors, hashes[hit], "right") - low
        at = np.repeat(hit, many)
        window = self.order[np.repeat(low - np.cumsum(many) + many, many) + np.arange(many.sum())]
        start, size = at - self.places[window], self.sizes[window]
        inside = (start >= begin[at]) & (start + size <= end[at])
        start, window, size = start[inside], window[inside], size[inside]
        for j in range(self.words.shape[1]):
            same = (size <= j) | (hashes[np.minimum(start + j, len(hashes) - 1)] == self.words[window, j])
            start, window, size = start[same], window[same], size[same]
        return window, start


def find_passages(documents: DataFrame, benchmark: DataFrame, window: int = 10, id: str = "doc_id",
                  text: str = "text", item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """Where benchmark windows occur in documents.

    Returns per document ``id``, ``n_words``, ``hits`` (stretches of words inside any occurrence,
    from ``start`` to before ``end``, apart and in order) and ``items`` (ids of the items found, as
    sorted strings). Null texts have no words and no hits. Rows that repeat both id and text count
    once. Without benchmark windows nothing is hit. The benchmark is looked up in blocks of
    ``WINDOWS_AT_ONCE`` windows, each against all documents.
    """
    spark = documents.sparkSession
    wanted = settle(benchmark_windows(benchmark, window, item_id, item_text)
                    .select("item", "words", F.xxhash64("words", "item").alias("at")), "windows")
    blocks = max(1, -(-wanted.count() // WINDOWS_AT_ONCE))
    docs = documents.select(F.col(id).alias("_id"), F.col(text).alias("_text"))

    def scan(block: int) -> DataFrame:
        rows = wanted.where(F.pmod("at", F.lit(blocks)) == block).orderBy("at").collect()
        runs = [r["words"] for r in rows]
        words = np.unique(np.array([w for r in runs for w in r], np.int64))
        counts = word_counts(docs, "_text", words) if len(words) else {}
        index = spark.sparkContext.broadcast(WindowIndex([r["item"] for r in rows], runs, counts))
        return docs.mapInArrow(functools.partial(_search, index), schema)

    schema = docs.select("_id").withColumns({
        "digest": F.lit(0).cast("long"), "n_words": F.lit(0).cast("long"),
        "hits": F.array().cast(_SPAN), "items": F.array().cast("array<string>")}).schema
    found = functools.reduce(DataFrame.unionByName, map(scan, range(blocks)))
    merged = F.aggregate(
        F.array_sort(F.flatten(F.collect_list("hits"))), F.array().cast(_SPAN),
        lambda done, x: F.when((F.size(done) > 0) & (F.element_at(done, -1)["end"] >= x["start"]), F.concat(
            F.slice(done, 1, F.size(done) - 1),
            F.array(F.struct(F.element_at(done, -1)["start"].alias("start"),
                             F.greatest(F.element_at(done, -1)["end"], x["end"]).alias("end")))))
        .otherwise(F.concat(done, F.array(x)))) if blocks > 1 else F.flatten(F.collect_set("hits"))
    return (found.groupBy("_id", "digest", "n_words")
                 .agg(merged.alias("hits"),
                      F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"))
                 .select(F.col("_id").alias(id), "n_words", "hits", "items"))


def _search(index, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    index = index.value
    for batch in pieces(batches, 1):
        found = hash_words(batch.column(1), NOT_ALPHANUMERIC)
        values, at = found.hashes.view(np.int64), found.bounds()
        digest = np.zeros(found.count, np.uint64)
        np.add.at(digest, found.texts, found.hashes * (2 * np.arange(len(values), dtype=np.uint64)
                                                       - 2 * at[found.texts].astype(np.uint64) + np.uint64(1)))
        hits: list[list[dict]] = [[] for _ in range(found.count)]
        items: list[set[str]] = [set() for _ in range(found.count)]
        if len(index.items) and len(values):
            windows, starts = index.matches(values, at[found.texts], at[found.texts + 1])
            order = np.argsort(starts, kind="stable")
            for w, s in zip(windows[order].tolist(), starts[order].tolist()):
                text = int(found.texts[s])
                items[text].add(index.items[w])
                start = s - int(at[text])
                end = start + int(index.sizes[w])
                if hits[text] and hits[text][-1]["end"] >= start:
                    hits[text][-1]["end"] = max(end, hits[text][-1]["end"])
                else:
                    hits[text].append({"start": start, "end": end})
        yield pa.RecordBatch.from_arrays([
            batch.column(0), pa.array(digest.view(np.int64)), pa.array(np.diff(at)),
            pa.array(hits, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
            pa.array([sorted(x) for x in items], pa.list_(pa.string()))],
            names=["_id", "digest", "n_words", "hits", "items"])


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document lie in ten-word passages of benchmark items, and of which."""
    found = find_passages(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    hit = F.aggregate("hits", F.lit(0).cast("long"), lambda n, x: n + x["end"] - x["start"])
    return found.select("doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.size("items") > 0).alias("contaminated"))
