"""Surrogate keys: consecutive integers in a total order, computed without a one-partition window.

New dimension rows are numbered ``start + 1, start + 2, …`` in a deterministic order, so the keys
do not depend on how the input happens to be partitioned, and keys already handed out never
change because new rows always start above the highest existing key.

The numbering is distributed the way ``zipWithIndex`` works: range-partition and sort on the order,
take each row's position inside its partition, and add the number of rows in all earlier
partitions.  The per-partition counts are a table with one row per partition, so collecting it is
bounded by the partition count, not by the data.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_POSITION_BITS = 33  # monotonically_increasing_id keeps the row position in its low 33 bits


def assign_sequence(df: DataFrame, order: Sequence[str], name: str, start: int = 0,
                    partitions: int | None = None,
                    freeze: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """``df`` plus ``name`` = start + 1 … start + n following ``order`` (which must be unique).

    The range-partitioned, sorted rows are frozen before counting so that the counts and the
    positions come from the same materialisation: ``freeze`` writes them out (the daily job) or,
    by default, they are cached.  A lost cached block is recomputed from the same shuffle (its
    partition bounds are fixed once sampled) and the same sort on a unique order, so it comes
    back identical.
    """
    spark = df.sparkSession
    n = partitions or max(1, spark.sparkContext.defaultParallelism)
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    pid = F.spark_partition_id()
    tagged = (ranged.withColumn("_pid", pid)
                    .withColumn("_pos", F.monotonically_increasing_id()
                                - F.shiftleft(pid.cast("long"), _POSITION_BITS)))
    tagged = freeze(tagged) if freeze is not None else tagged.persist(StorageLevel.MEMORY_AND_DISK)
    counts = tagged.groupBy("_pid").agg(F.count("*").alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    return (tagged.join(F.broadcast(offsets), "_pid")
                  .withColumn(name, (F.lit(start) + F.col("_off") + F.col("_pos") + 1).cast("bigint"))
                  .drop("_pid", "_pos", "_off"))
