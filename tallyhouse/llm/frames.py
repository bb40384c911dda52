"""DataFrame helpers of the corpus operators: written intermediates and joins on uneven keys."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_PIECE_BYTES = 8 << 20


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a folder of tables."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def join_uneven(left: DataFrame, right: DataFrame, key: str, rows: str) -> DataFrame:
    """Inner join of ``left`` with ``right``, which holds each key once, however uneven the keys.

    ``rows`` is a column of ``right`` that says how many left rows have the key. Keys with more
    than a thousandth of all those rows, a thousand keys at most, are broadcast, so that their left
    rows stay where they are; the others meet in a shuffle. Both sides are read more than once and
    should be written tables. Rows with a null key match nothing.
    """
    total = right.agg(F.sum(rows)).first()[0] or 0
    common = F.col(rows) > total / 1000
    hot = F.broadcast(right.where(common))
    rest = left.join(F.broadcast(right.where(common).select(key)), key, "left_anti")
    return left.join(hot, key).unionByName(rest.join(right.where(~common), key))


def fold(doc_id: Column, folds: int) -> Column:
    """The fold of a document: crc32 of its id as text, modulo ``folds``."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def pieces(batches: Iterator[pa.RecordBatch], text: int, size: int = _PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches into runs of rows whose text column holds about ``size`` bytes.

    A longer single text comes alone. This bounds the memory of numpy work on each piece.
    """
    for batch in batches:
        rows = max(1, int(size * batch.num_rows / max(1, batch.column(text).nbytes)))
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)
