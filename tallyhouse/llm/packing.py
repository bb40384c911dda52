"""Best-fit packing of token sequences under several limits at once.

A training sequence has room for so many tokens, so many documents and so much attention, which costs each
document the square of its length. Documents of one length are alike to the packer. So it packs the numbers
of documents of each length, longest first, into groups of equally full sequences, which takes the same few
steps however many documents there are, and gives what placing them one by one gives. The plan that comes out
says where the k-th document of each length goes, and every task looks its own documents up in it.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.llm.frames import pieces, table
from tallyhouse.llm.wavelet import END, default_tokenizer, encoder
from tallyhouse.session import settle


@dataclass(frozen=True)
class Limits:
    """What one sequence holds. By default only its tokens limit it."""

    tokens: int = 1024
    documents: int | None = None
    attention: int | None = None  #: the sum of its documents' squared lengths
    weights: tuple[float, float, float] = (1.0, 0.0, 0.0)  #: of the three, in the choice of a sequence

    def room(self) -> np.ndarray:
        documents = self.tokens if self.documents is None else self.documents
        return np.array([self.tokens, documents, self.tokens**2 if self.attention is None else self.attention])

    def longest(self) -> int:
        """The longest piece that fits a sequence of its own."""
        return min(self.tokens, math.isqrt(int(self.room()[2])))


@dataclass(frozen=True)
class Plan:
    """Steps of the packing: from item ``first`` on, ``each`` items go to every sequence from ``sequence`` on.

    Items are numbered through all lengths, from short to long; ``starts`` has the first of each length.
    """

    starts: np.ndarray
    first: np.ndarray
    each: np.ndarray
    sequence: np.ndarray
    offset: np.ndarray
    sequences: int

    def place(self, lengths: np.ndarray, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of the items that come ``numbers``-th, from 0, among those of their length."""
        items = self.starts[lengths] + numbers
        step = np.searchsorted(self.first, items, "right") - 1
        inside = items - self.first[step]
        return (self.sequence[step] + inside // self.each[step],
                self.offset[step] + inside % self.each[step] * lengths)


def plan(counts: Mapping[int, int], limits: Limits, by_product: bool = False) -> Plan:
    """Pack ``counts`` items of each length, longest first, each where it fits best.

    Best is the sequence whose room left, by share of each limit and weighted, is smallest afterwards or, with
    ``by_product``, whose room has the largest weighted product with the item's needs. A new sequence is begun
    only where an item fits no other.
    """
    full = limits.room()
    weights = np.array(limits.weights)
    rooms = np.zeros((0, 3), np.int64)  # of groups of equally full sequences
    groups: list[tuple[int, int]] = []  # the first sequence of each group, and how many they are
    steps: list[tuple[int, int, int, int]] = []
    starts = np.zeros(limits.tokens + 2, np.int64)
    for length, n in counts.items():
        starts[length + 1] += n
    starts, begun = np.cumsum(starts), 0
    for length in sorted(counts, reverse=True):
        needs, item, left = np.array([length, 1, length**2]), int(starts[length]), counts[length]
        while left:
            fits = np.flatnonzero((rooms >= needs).all(axis=1))
            if len(fits):
                room = rooms[fits]
                cost = -(room / full * needs / full) @ weights if by_product else (((room - needs) / full) ** 2) @ weights
                at = int(fits[np.argmin(cost)])
                first, size = groups.pop(at)
                room = rooms[at]
                rooms = np.delete(rooms, at, axis=0)
            else:
                room, first, size = full, begun, -(-left // int((full // needs).min()))
                begun += size
            # By the room left, the sequence just chosen is chosen again until it has no more room for this length.
            each = 1 if by_product else int((room // needs).min())
            whole = min(size, left // each)
            some = 0 if whole == size else left - whole * each
            parts = [(first, whole, each), (first + whole, 1 if some else 0, some)]
            for sequence, many, items in parts:
                if many:
                    steps.append((item, items, sequence, int(full[0] - room[0])))
                    item, left = item + many * items, left - many * items
            for sequence, many, items in [*parts, (first + whole + (some > 0), size - whole - (some > 0), 0)]:
                if many:
                    groups.append((sequence, many))
                    rooms = np.vstack([rooms, room - items * needs])
    first, each, sequence, offset = np.array(sorted(steps) or [(0, 1, 0, 0)]).T
    return Plan(starts, first, each, sequence, offset, begun)


def best_plan(counts: Mapping[int, int], limits: Limits) -> Plan:
    """The plan of either rule that needs fewer sequences."""
    return min((plan(counts, limits, rule) for rule in (False, True)), key=lambda p: p.sequences)


def pack(items: DataFrame, length: str = "length", limits: Limits = Limits()) -> DataFrame:
    """``items`` with ``sequence_id``, numbered from 0, and ``offset``, the tokens before the item in it.

    Each row's ``length`` is between 1 and ``limits.longest()``. Columns of these names are replaced. Repeated
    rows are packed each for itself, and an empty table stays empty. Only the number of items of each length,
    at most as many numbers as a sequence has tokens, comes to the driver.
    """
    rows = items.select(F.struct("*").alias("item"), F.col(length).cast("int").alias("length"))
    most = limits.tokens + 1

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """How many items of the same length came before in the partition."""
        seen = np.zeros(most, np.int64)
        for batch in batches:
            lengths = batch.column(1).to_numpy()
            order, here = np.argsort(lengths, kind="stable"), np.bincount(lengths, minlength=most)
            numbers = np.empty(len(lengths), np.int64)
            numbers[order] = np.arange(len(lengths)) - (np.cumsum(here) - here - seen)[lengths[order]]
            seen += here
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(numbers)], names=["item", "length", "number"])

    schema = rows.withColumn("number", F.lit(0).cast("long")).schema
    numbered = settle(rows.mapInArrow(number, schema).withColumn("part", F.spark_partition_id()), "items")
    parts = settle(numbered.groupBy("part", "length").agg(F.count("*").alias("n")), "lengths")
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    earlier = parts.select("part", "length", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))
    found = best_plan({r["length"]: r["n"] for r in parts.groupBy("length").agg(F.sum("n").alias("n")).collect()}, limits)
    sent = items.sparkSession.sparkContext.broadcast(found)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sequence, offset = sent.value.place(batch.column(1).to_numpy(), batch.column(2).to_numpy())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sequence), pa.array(offset)],
                                             names=["item", "sequence_id", "offset"])

    schema = rows.select("item", F.lit(0).cast("long").alias("sequence_id"), F.lit(0).cast("long").alias("offset")).schema
    placed = (numbered.join(earlier, ["part", "length"])
                      .select("item", "length", (F.col("number") + F.col("earlier")).alias("number")).mapInArrow(place, schema))
    kept = [F.col("item").getField(c).alias(c) for c in items.columns if c not in ("sequence_id", "offset")]
    return placed.select(*kept, "sequence_id", "offset")


def token_pieces(documents: DataFrame, tokenizer: str, longest: int, id: str = "doc_id", text: str = "text",
                 end: int = END) -> DataFrame:
    """Every text's ids, ``end`` after them, cut where there are more than ``longest``.

    All pieces but a text's first have that length. One row per piece: ``id``, ``piece`` (from 0), ``start`` (ids
    of the text before it), ``length`` and ``ids_crc32`` over its ids as little-endian unsigned 32-bit integers.
    Null texts count as empty and have the end id alone.
    """
    schema = documents.select(
        id, F.lit(0).alias("piece"), *(F.lit(0).cast("long").alias(c) for c in ("start", "length", "ids_crc32"))).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, 1, 2 << 20):
            rows = []
            for at, ids in enumerate(encoder(tokenizer)(batch.column(1).to_pylist())):
                ids = np.append(ids, np.uint32(end)).astype("<u4")
                cuts = [0, *range(len(ids) % longest or longest, len(ids) + 1, longest)] if len(ids) > longest else [0, len(ids)]
                rows += [(at, i, a, b - a, zlib.crc32(ids[a:b])) for i, (a, b) in enumerate(zip(cuts, cuts[1:]))]
            of, piece, start, length, crc = np.array(rows, np.int64).reshape(-1, 5).T
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(of)), pa.array(piece.astype(np.int32)), pa.array(start), pa.array(length), pa.array(crc)],
                names=[id, "piece", "start", "length", "ids_crc32"])

    return documents.select(id, text).mapInArrow(run, schema)


def document_packing(spark: SparkSession, folder: str) -> DataFrame:
    """All documents' tokens in sequences of 1024."""
    limits = Limits()
    return pack(token_pieces(table(spark, folder, "documents"), default_tokenizer(), limits.longest()), limits=limits)
