"""Spelling variants: words that differ from a far more frequent one by a single edit.

Words that one inserted, deleted or replaced character separates share their first or their last half, and
of what is left after it again the first or the last half. Words that share such parts meet in tiles of
bounded size. In a tile their characters stand in padded matrices, once from the left and once from the
right, and blocks of pairs are compared at once: a common beginning and a common end that together reach
the longer word's length less one mean a single edit.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.frames import join_uneven, pieces
from tallyhouse.session import settle

#: Runs of Latin letters, U+00D7 and U+00F7 among them.
WORD = re.compile("[A-Za-zÀ-ÿ]+")
#: Words of one block of a tile, on average. A tile compares a block with itself or with one other.
BLOCK = 256
_CELLS = 1 << 21
_HELD = 200_000


def count_words(documents: DataFrame, id: str = "doc_id", text: str = "text",
                change: Callable[[Any, str], str] | None = None) -> DataFrame:
    """``word`` and ``n``: how often each run of letters occurs in all whole texts, with A-Z in lower case.

    ``change``, if given, takes a document's id and one of its words and returns what to count instead, for
    instance to mask names. Null and empty texts have no words, and repeated rows count each time.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter[str] = Counter()

        def counted() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(held.keys(), pa.string()), pa.array(held.values(), pa.int64())],
                                              names=["word", "n"])

        for batch in batches:
            for part in pieces([batch], 1):
                for name, raw in zip(part.column(0).to_pylist(), part.column(1).cast(pa.binary()).to_pylist()):
                    found = WORD.findall((raw or b"").lower().decode())
                    if change is None:
                        held.update(found)
                    else:
                        for word, n in Counter(found).items():
                            held[change(name, word)] += n
                    if len(held) > _HELD:
                        yield counted()
                        held.clear()
        yield counted()

    return (documents.select(id, text).mapInArrow(run, "word string, n long")
                     .groupBy("word").agg(F.sum("n").alias("n")))


def _shared_parts(word: Column) -> Column:
    """A number for each way in which the word may share half, and half of the rest, with a word one edit away.

    ``longer`` is the length of the longer of two such words: this one's, or one more.
    """
    def halves(rest: Column, longer: Column) -> list[tuple[Column, Column, Column]]:
        half = F.floor(longer / 2).cast("int")
        size = F.length(rest)
        return [(F.substring(rest, F.lit(1), half), F.substring(rest, half + 1, size), longer - half),
                (F.substring(rest, size - half + 1, half), F.substring(rest, F.lit(1), size - half), longer - half)]

    def numbers(longer: Column) -> list[Column]:
        return [F.xxhash64(longer, F.lit(2 * i + j), first, second)
                for i, (first, rest, left) in enumerate(halves(word, longer))
                for j, (second, _, _) in enumerate(halves(rest, left))]

    return F.array(*numbers(F.length(word)), *numbers(F.length(word) + 1))


def one_edit_apart(words: list[str], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether the words at ``a`` and ``b`` differ by exactly one inserted, deleted or replaced character."""
    sizes = np.array([len(w) for w in words])
    width = int(sizes.max())
    left = np.array(words, f"<U{width}").view(np.uint32).reshape(-1, width)
    # The same characters from the last to the first.
    place = sizes[:, None] - 1 - np.arange(width)
    right = np.where(place >= 0, np.take_along_axis(left, place.clip(min=0), axis=1), 0)
    longer, shorter = np.maximum(sizes[a], sizes[b]), np.minimum(sizes[a], sizes[b])
    apart = left[a] != left[b]
    common = apart.argmax(axis=1) + (right[a] != right[b]).argmax(axis=1)
    return (common >= longer - 1) & (longer - shorter <= 1) & apart.any(axis=1)


def _blocks(tiles: list[list[dict]]) -> Iterator[tuple[list[dict], np.ndarray, np.ndarray]]:
    """The words of some tiles, and pairs of them to compare; as many as fit a bounded number of characters.

    In a tile of two blocks only words of different blocks are paired.
    """
    tiles = sorted(tiles, key=lambda tile: len(tile[0]["word"]))
    held, cells, at = [], 0, 0
    while at < len(tiles) or held:
        if at == len(tiles) or (held and cells > _CELLS):
            entries = [x for tile in held for x in tile]
            first = np.cumsum([0, *map(len, held)])
            pairs = [np.triu_indices(len(tile), 1) for tile in held]
            a, b = (np.concatenate([p[k] + low for p, low in zip(pairs, first)]) for k in (0, 1))
            block, two = np.array([x["block"] for x in entries]), np.array([x["two"] for x in entries])
            kept = ~two[a] | (block[a] != block[b])
            yield entries, a[kept], b[kept]
            held, cells = [], 0
        else:
            held.append(tiles[at])
            cells += len(tiles[at]) ** 2 // 2 * len(tiles[at][0]["word"])
            at += 1


def near_words(words: DataFrame) -> DataFrame:
    """``word``, ``near`` and ``near_n``: all pairs of words one edit apart, both ways round, each once.

    ``words`` is a written table of distinct words (``word``) of four characters or more and their counts (``n``).
    """
    keyed = words.select("word", "n", F.explode(_shared_parts(F.col("word"))).alias("part"))
    sizes = settle(keyed.groupBy("part").agg(F.count("*").alias("size")).where("size > 1"), "parts")
    blocks = F.ceil(F.col("size") / BLOCK).cast("int")
    mine = F.pmod(F.xxhash64("word"), F.col("blocks")).cast("int")
    tiles = (join_uneven(keyed, sizes, "part", "size").withColumn("blocks", blocks).withColumn("block", mine)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .groupBy("part", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"))
             .agg(F.collect_list(F.struct("word", "n", "block", (F.col("block") != F.col("other")).alias("two"))).alias("tile")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                for entries, a, b in _blocks(batch.column(0).slice(at, 1000).to_pylist()):
                    near = one_edit_apart([x["word"] for x in entries], a, b) if len(a) else np.zeros(0, bool)
                    ways = [(entries[i], entries[j]) for x, y in zip(a[near].tolist(), b[near].tolist())
                            for i, j in ((x, y), (y, x))]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([x["word"] for x, _ in ways], pa.string()), pa.array([y["word"] for _, y in ways], pa.string()),
                         pa.array([y["n"] for _, y in ways], pa.int64())], names=["word", "near", "near_n"])

    return tiles.select("tile").mapInArrow(run, "word string, near string, near_n long").dropDuplicates(["word", "near"])


def group_variants(counts: DataFrame, least_length: int = 7, least_count: int = 2, times: int = 10) -> DataFrame:
    """Each word's standard form: the most frequent word one edit away, if ``times`` as frequent or more.

    ``counts`` has ``word`` and ``n``, each word once. One row per word of at least ``least_length`` characters
    (four or more) and ``least_count`` occurrences: ``word``, ``form`` (null without one; of equally frequent
    words the first in code-point order), ``root`` (the last form on the way from form to form, or the word
    itself), ``n``, ``n_near`` (words one edit away) and ``form_n``. Null words are left out.
    """
    words = settle(counts.where((F.length("word") >= max(least_length, 4)) & (F.col("n") >= least_count))
                         .select("word", "n"), "words")
    best = near_words(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    is_form = -F.col("best.less") >= F.col("n") * times
    found = settle(words.join(best, "word", "left").select(
        "word", F.when(is_form, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(is_form, -F.col("best.less")).alias("form_n")), "forms")
    roots = found.where("form is not null").select("word", F.col("form").alias("root"))
    # Counts grow by ``times`` with each form, which bounds the way; each round doubles what is covered of it.
    most = found.agg(F.max("n")).first()[0] or 1
    for _ in range(math.ceil(math.log2(max(1.0, math.log(most, max(times, 2)))))):
        roots = settle(roots, "roots")
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root"))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
