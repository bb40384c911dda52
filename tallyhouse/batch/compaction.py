"""Merges the small files that daily batches leave behind.

Every batch adds files of its own to the tables that grow, so a full read opens more files with each day.
Compaction rewrites only partitions of small files, into files of a set size, and leaves large ones as they
are.  What it has merged before is merged again only with what has come since.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.batch.store import WarehouseStore

GROWING = ("store_rejects", "product_rejects", "customer_rejects", "sales_rejects", "stage_sales", "fact_sales")
FILE_BYTES = 64 << 20


def _count(store: WarehouseStore, column: str) -> DataFrame:
    """Files and bytes of each growing table, their number named ``column``."""
    tables = [store.files(table).agg(F.count("*").alias(column), F.coalesce(F.sum("length"), F.lit(0)).alias("bytes"))
                   .select(F.lit(table).alias("table_name"), "*") for table in GROWING]
    out = tables[0]
    for one in tables[1:]:
        out = out.unionByName(one)
    return store.spark.createDataFrame(out.collect(), out.schema)  # one row per table, as it is now


def compact(store: WarehouseStore, clock: Callable[[], dt.datetime], file_bytes: int = FILE_BYTES) -> DataFrame:
    """Merge small files of the growing tables, all tables at one moment for readers.

    One row per table: ``table_name``, ``row_count``, ``files_before``, ``files_after`` and ``bytes_after``.
    Rows keep their values, keys included.  A table whose small files can't be fewer is left alone.
    """
    before = _count(store, "files_before").drop("bytes")
    rewritten = {}
    for table in GROWING:
        sizes = store.files(table).groupBy("batch_id").agg(F.count("*").alias("files"), F.sum("length").alias("bytes"))
        small = sizes.where(F.col("bytes") < F.col("files") * (file_bytes // 2)).collect()  # one row per batch
        files = 1 + sum(r["bytes"] for r in small) // file_bytes
        if sum(r["files"] for r in small) > files:
            ids = [r["batch_id"] for r in small]
            rows = store.read_partitions(table, ids)
            rewritten[table] = ids, rows.repartition(files)
    if rewritten:
        store.replace(rewritten, clock())
    counts = None
    for table in GROWING:
        rows = store.read_committed(table)
        one = (store.spark.createDataFrame([(table, 0)], "table_name string, row_count bigint") if rows is None else
               rows.agg(F.count("*").alias("row_count")).select(F.lit(table).alias("table_name"), "row_count"))
        counts = one if counts is None else counts.unionByName(one)
    return (counts.join(before, "table_name").join(_count(store, "files_after"), "table_name")
                  .select("table_name", "row_count", "files_before", "files_after", F.col("bytes").alias("bytes_after")))
