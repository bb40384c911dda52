"""Reconciliation checks run on a built warehouse before it is published.

Each check returns a small DataFrame; a sound warehouse gives zero violations, balanced
conservation and equal control totals.  ``reconciliation_report`` gathers them in one table.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F



def staging_dedup_check(stage_customer: DataFrame, customer_rejects: DataFrame) -> DataFrame:
    """Customer ids repeated in staging (0 when right) and in-batch duplicate rejects."""
    repeated = (stage_customer.groupBy("customer_id").count().where("count > 1")
                .select(F.lit(1).alias("r"), F.lit(0).alias("d")))
    dups = (customer_rejects.where(F.col("reject_reason") == "duplicate_customer_id_in_batch")
            .select(F.lit(0).alias("r"), F.lit(1).alias("d")))
    return _side_by_side(repeated.unionByName(dups), {"repeated_customer_ids": "r",
                                                      "duplicate_rejects": "d"}, "bigint")


def _side_by_side(tagged: DataFrame, outputs: dict[str, str], dtype: str) -> DataFrame:
    """One row of sums over a union whose rows each feed one output column (no join needed)."""
    return tagged.agg(*[F.coalesce(F.sum(src), F.lit(0)).cast(dtype).alias(name)
                        for name, src in outputs.items()])


def row_conservation(landed_sales: DataFrame, new_sales: DataFrame, sales_rejects: DataFrame,
                     ignored_sales: DataFrame) -> DataFrame:
    """Per batch date: landed lines = staged + rejected + ignored."""
    def per(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy("batch_date").agg(F.count("*").alias(name))
    out = (per(landed_sales, "landed_rows")
           .join(per(new_sales, "staged_rows"), "batch_date", "left")
           .join(per(sales_rejects, "rejected_rows"), "batch_date", "left")
           .join(per(ignored_sales, "ignored_rows"), "batch_date", "left"))
    cols = ["landed_rows", "staged_rows", "rejected_rows", "ignored_rows"]
    out = out.select("batch_date", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                                     for c in cols])
    return (out.withColumn("balanced", F.col("landed_rows") == F.col("staged_rows")
                           + F.col("rejected_rows") + F.col("ignored_rows"))
               .orderBy("batch_date"))


def dq_flag_distribution(stage_sales: DataFrame) -> DataFrame:
    return (stage_sales.groupBy("return_reason_dq_flag").agg(F.count("*").alias("rows"))
            .orderBy("return_reason_dq_flag"))


def calendar_check(dim_date: DataFrame, as_of: dt.date) -> DataFrame:
    """Row count, the gap-free expected count and whether the as-of day is present."""
    return dim_date.agg(
        F.count("*").alias("row_count"),
        (F.datediff(F.max("full_date"), F.min("full_date")) + 1).cast("bigint").alias("expected_count"),
        F.max(F.col("full_date") == F.lit(as_of)).alias("has_as_of"))


def calendar_coverage(stage_sales: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Staged sales whose transaction date has no calendar row (they never reach the fact)."""
    days = dim_date.select(F.col("full_date").alias("_day"))
    sales = stage_sales.select(F.to_date("transaction_ts").alias("_day"))
    # The calendar is bounded by its parameters, so it is broadcast.
    return (sales.join(F.broadcast(days), "_day", "left_anti")
                 .agg(F.count("*").alias("missing_sales")))


def warehouse_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Labelled row counts of the published tables."""
    parts = [df.agg(F.count("*").alias("row_count")).withColumn("table_name", F.lit(name))
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("table_name", "row_count")


def one_current_version(dim_customer: DataFrame, dim_product: DataFrame,
                        dim_store: DataFrame) -> DataFrame:
    def many(df: DataFrame, name: str, key: str, current: bool) -> DataFrame:
        d = df.where("is_current") if current else df
        return (d.groupBy(F.col(key).alias("natural_key")).agg(F.count("*").alias("current_rows"))
                 .where("current_rows > 1").withColumn("dimension", F.lit(name)))
    out = (many(dim_customer, "customer", "customer_id", True)
           .unionByName(many(dim_product, "product", "product_code", True))
           .unionByName(many(dim_store, "store", "store_id", False)))
    return out.select("dimension", "natural_key", "current_rows")


def _overlaps(df: DataFrame, name: str, key: str) -> DataFrame:
    """Overlapping version pairs of one dimension.

    A running maximum of ``valid_to`` over each key's versions, sorted by start, finds the keys
    that have any overlap in one pass; only those keys are paired up to name the pairs, so a
    sound dimension never pays for pairing.
    """
    v = (df.where(F.col("valid_to") >= F.col("valid_from"))
           .select(F.col(key).alias("natural_key"), "valid_from", "valid_to",
                   F.col(f"{name}_key").alias("_id")))
    w = (Window.partitionBy("natural_key").orderBy("valid_from", "valid_to")
         .rowsBetween(Window.unboundedPreceding, -1))
    bad_keys = (v.withColumn("_prev_to", F.max("valid_to").over(w))
                 .where(F.col("valid_from") <= F.col("_prev_to"))
                 .select("natural_key").distinct())
    suspects = v.join(bad_keys, "natural_key", "left_semi")
    a = suspects.alias("a")
    b = suspects.alias("b")
    first_le = ((F.col("a.valid_from") < F.col("b.valid_from"))
                | ((F.col("a.valid_from") == F.col("b.valid_from"))
                   & ((F.col("a.valid_to") < F.col("b.valid_to"))
                      | ((F.col("a.valid_to") == F.col("b.valid_to")) & (F.col("a._id") < F.col("b._id"))))))
    pairs = a.join(b, (F.col("a.natural_key") == F.col("b.natural_key")) & first_le
                   & (F.col("a.valid_to") >= F.col("b.valid_from"))
                   & (F.col("b.valid_to") >= F.col("a.valid_from")))
    return pairs.select(F.lit(name).alias("dimension"), F.col("a.natural_key").alias("natural_key"),
                        F.col("a.valid_from").alias("first_valid_from"),
                        F.col("a.valid_to").alias("first_valid_to"),
                        F.col("b.valid_from").alias("second_valid_from"),
                        F.col("b.valid_to").alias("second_valid_to"))


def version_overlap_check(dim_customer: DataFrame, dim_product: DataFrame) -> DataFrame:
    return (_overlaps(dim_customer, "customer", "customer_id")
            .unionByName(_overlaps(dim_product, "product", "product_code")))


def unknown_key_counts(fact: DataFrame) -> DataFrame:
    return fact.agg(F.count_if(F.col("customer_key") == -1).alias("unknown_customers"),
                    F.count_if(F.col("product_key") == -1).alias("unknown_products"),
                    F.count_if(F.col("store_key") == -1).alias("unknown_stores"))


def control_totals(stage_sales: DataFrame, fact: DataFrame) -> DataFrame:
    none = F.lit(None).cast("decimal(12,2)")
    tagged = (stage_sales.select(F.col("net_amount").alias("s"), none.alias("f"))
              .unionByName(fact.select(none.alias("s"), F.col("net_amount").alias("f"))))
    out = _side_by_side(tagged, {"staging_total": "s", "fact_total": "f"}, "decimal(22,2)")
    return out.withColumn("difference",
                          (F.col("staging_total") - F.col("fact_total")).cast("decimal(22,2)"))


def _repeated_rows(df: DataFrame, key: str | list[str]) -> DataFrame:
    """Rows whose key value occurs more than once."""
    k = [key] if isinstance(key, str) else key
    return (df.groupBy(*k).agg(F.count("*").alias("n")).where("n > 1")
              .agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("violations")))


def constraint_violations(stages: dict[str, DataFrame], dim_date: DataFrame,
                          dim_store: DataFrame, dim_product: DataFrame,
                          dim_customer: DataFrame, fact: DataFrame) -> DataFrame:
    """Key, not-null and reference rules of the warehouse; every count is 0 when sound."""
    def rule(name: str, df: DataFrame) -> DataFrame:
        return df.select(F.lit(name).alias("rule"), "violations")

    def union_counts(frames: list[DataFrame]) -> DataFrame:
        out = frames[0]
        for f in frames[1:]:
            out = out.unionByName(f)
        return out.agg(F.sum("violations").cast("bigint").alias("violations"))

    stage_keys = {"store": "store_id", "product": "product_code", "customer": "customer_id",
                  "sales": "sales_id"}
    history_null = [d.agg(F.count_if(F.col("valid_from").isNull() | F.col("valid_to").isNull()
                                     | F.col("is_current").isNull()).cast("bigint").alias("violations"))
                    for d in (dim_product, dim_customer)]

    def missing_ref(col: str, dim: DataFrame, dim_key: str) -> DataFrame:
        # Counted per key first: a key with a third of all lines is one row in the join.
        keys = dim.select(F.col(dim_key).alias(col))
        return (fact.groupBy(col).agg(F.count("*").alias("n")).join(keys, col, "left_anti")
                    .agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("violations")))

    rows = [
        rule("stage_key_unique", union_counts([_repeated_rows(stages[n], k) for n, k in stage_keys.items()])),
        rule("dim_date_key_unique", _repeated_rows(dim_date, "date_key")),
        rule("dim_key_unique", union_counts([_repeated_rows(dim_store, "store_key"),
                                             _repeated_rows(dim_product, "product_key"),
                                             _repeated_rows(dim_customer, "customer_key")])),
        rule("fact_key_unique", _repeated_rows(fact, "sales_id")),
        rule("dim_not_null", union_counts(history_null)),
        rule("fact_date_ref", missing_ref("date_key", dim_date, "date_key")),
        rule("fact_customer_ref", missing_ref("customer_key", dim_customer, "customer_key")),
        rule("fact_product_ref", missing_ref("product_key", dim_product, "product_key")),
        rule("fact_store_ref", missing_ref("store_key", dim_store, "store_key")),
    ]
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


def reconciliation_report(checks: dict[str, DataFrame]) -> DataFrame:
    """Every post-build check in one table: (check, metric, value as text, ok)."""
    parts = []
    for name, df in checks.items():
        metrics = [c for c in df.columns]
        parts.append(df.select(F.lit(name).alias("check"),
                               F.to_json(F.struct(*metrics)).alias("result")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def reject_summary(rejects: dict[str, DataFrame]) -> DataFrame:
    """Rejected rows per batch date, feed and reason: the quarantine's daily summary."""
    parts = [df.groupBy("batch_date", "reject_reason").agg(F.count("*").alias("rows"))
               .withColumn("feed", F.lit(name))
             for name, df in rejects.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return (out.select("batch_date", "feed", "reject_reason", "rows")
               .orderBy("batch_date", "feed", "reject_reason"))


def version_changes(dim: DataFrame, key: str, surrogate: str, tracked: Sequence[str]) -> DataFrame:
    """``key``, ``versions`` and ``changes`` of every natural key of a history dimension.

    ``changes`` has a list for each version after the first, in the order in which batches opened
    them, with the sorted names of the attributes that differ, null-safely, from the version before.
    """
    before = Window.partitionBy(key).orderBy("opened_batch", surrogate)
    changed = F.array_compact(F.array(*[
        F.when(~F.col(c).eqNullSafe(F.lag(c).over(before)), F.lit(c)) for c in sorted(tracked)]))
    rows = dim.where(F.col(surrogate) > 0).select(
        key, F.row_number().over(before).alias("no"), changed.alias("names"))
    later = F.collect_list(F.when(F.col("no") > 1, F.struct("no", "names")))
    return rows.groupBy(key).agg(F.count("*").alias("versions"),
                                 F.transform(F.array_sort(later), lambda x: x["names"]).alias("changes"))
