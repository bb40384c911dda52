"""Type-2 slowly changing dimensions from a sequence of staged rows.

Given the rows a run of batches keeps for each natural key (at most one per key and batch) and the
current version of every key before the run, a new version opens at every row whose tracked
attributes differ, null-safely, from the previous row's; the version before it closes the day
before.  Validity is by day and inclusive at both ends; an open version ends 9999-12-31.

Because every batch compares the staged row with the current version, and a key's staged row only
changes when a batch keeps a row for it, comparing consecutive kept rows of one key gives exactly
the versions that applying the batches one at a time would give.  One window per natural key
replaces the per-batch loop; a key's group holds at most one row per batch.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

OPEN_END = dt.date(9999, 12, 31)
HISTORY_COLUMNS = ("valid_from", "valid_to", "is_current")
# Bookkeeping carried by stored versions: the batch that opened a version and the one that closed
# it.  They let a late fact find the version that was valid when its own batch was applied.
BATCH_COLUMNS = ("opened_batch", "closed_batch")


def versions(kept: DataFrame, key: str, tracked: Sequence[str],
             prior_current: DataFrame | None = None,
             initial_date: dt.date | None = None,
             initial_from: str | None = None) -> tuple[DataFrame, DataFrame]:
    """(new versions, closings of prior current versions).

    ``kept``: key, ``batch_date`` and the tracked columns, one row per key and batch.
    ``prior_current``: key and tracked columns of each key's current version before the run.
    ``initial_date``: the batch that loads an empty dimension; its versions are valid from the
    ``initial_from`` column (e.g. the onboarding date) instead of from the batch date.

    New versions carry the tracked columns, validity and ``opened_batch``/``closed_batch``.
    Closings carry the key, ``valid_to`` and ``closed_batch`` for the prior current version.
    """
    attrs = F.struct(*[F.col(c) for c in tracked])
    rows = kept.select(key, "batch_date", *tracked).withColumn("_prior", F.lit(False))
    if prior_current is not None:
        rows = rows.unionByName(
            prior_current.select(key, *tracked)
            .withColumn("batch_date", F.lit(None).cast("date"))
            .withColumn("_prior", F.lit(True)))
    by_key = Window.partitionBy(key).orderBy(F.col("batch_date").asc_nulls_first())
    prev = F.lag(attrs).over(by_key)
    changes = (rows.withColumn("_change", F.col("_prior") | prev.isNull() | ~attrs.eqNullSafe(prev))
                   .where("_change")
                   .withColumn("_next", F.lead("batch_date").over(by_key)))
    end = F.date_sub(F.col("_next"), 1)

    opened = changes.where(~F.col("_prior"))
    start = F.col("batch_date")
    if initial_date is not None and initial_from is not None:
        start = F.when(F.col("batch_date") == F.lit(initial_date), F.col(initial_from)).otherwise(start)
    opened = opened.select(
        key, *tracked,
        start.alias("valid_from"),
        F.coalesce(end, F.lit(OPEN_END)).alias("valid_to"),
        F.col("_next").isNull().alias("is_current"),
        F.col("batch_date").alias("opened_batch"),
        F.col("_next").alias("closed_batch"))

    closings = (changes.where(F.col("_prior") & F.col("_next").isNotNull())
                       .select(key, end.alias("valid_to"), F.col("_next").alias("closed_batch")))
    return opened, closings


def merge(prior: DataFrame | None, opened: DataFrame, closings: DataFrame, key: str,
          key_column: str) -> DataFrame:
    """The dimension after the run: prior rows with their closings applied, plus new versions.

    ``opened`` must already carry surrogate keys in ``key_column``.  Closings apply to the
    current version of their key; history rows are never deleted.
    """
    if prior is None:
        return opened
    cols = prior.columns
    c = closings.select(F.col(key).alias("_ck"), F.col("valid_to").alias("_cto"),
                        F.col("closed_batch").alias("_cb"), F.lit(True).alias("_closing"))
    joined = prior.join(c, (prior[key] == c["_ck"]) & prior["is_current"], "left")
    closed = F.coalesce(F.col("_closing"), F.lit(False))
    updated = joined.select(*[
        (F.when(closed, F.col("_cto")).otherwise(F.col(x)).alias(x) if x == "valid_to" else
         F.when(closed, F.lit(False)).otherwise(F.col(x)).alias(x) if x == "is_current" else
         F.when(closed, F.col("_cb")).otherwise(F.col(x)).alias(x) if x == "closed_batch" else
         F.col(x))
        for x in cols])
    return updated.unionByName(opened.select(*cols))
