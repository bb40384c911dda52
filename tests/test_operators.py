"""Generic operators checked against brute-force versions on rows the tests build."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from tallyhouse.operators import dedup, keys, scd2
from tallyhouse.operators.lookup import JoinSizing, hot_keys, lookup, split_hot_keys
from tallyhouse.plans.warehouse import already_staged


def test_assign_sequence_is_dense_ordered_and_partition_independent(spark):
    rows = [(f"k{i:04d}", dt.date(2024, 1, 1 + i % 5)) for i in range(500)]
    random.Random(7).shuffle(rows)
    df = spark.createDataFrame(rows, "key string, day date")
    expected = {k: i + 11 for i, (k, _) in enumerate(sorted(rows, key=lambda r: (r[1], r[0])))}
    for parts in (1, 3, 8):
        out = keys.assign_sequence(df.repartition(parts), ["day", "key"], "sk", start=10,
                                   partitions=parts)
        got = {r["key"]: r["sk"] for r in out.collect()}
        assert got == expected


def test_mark_first_orders_nulls_first_and_keeps_one_per_group(spark):
    rows = [("a", None, "f", 2), ("a", "x", "f", 3), ("b", "y", "f", 4), ("b", "y", "f", 5),
            ("c", "z", "g", 1)] + [("h", "same", "f", n) for n in range(6, 200)]
    df = spark.createDataFrame(rows, "key string, v string, source_file string, line_no int")
    firsts = {(r["key"], r["line_no"]) for r in
              dedup.mark_first(df, ["key"], ["v"]).where("is_first").collect()}
    assert firsts == {("a", 2), ("b", 4), ("c", 1), ("h", 6)}


def _fact_rows(n_rows: int):
    rng = random.Random(3)
    out = []
    for i in range(n_rows):
        k = "HOT" if i % 3 == 0 else (None if i % 7 == 0 else f"K{rng.randrange(40)}")
        out.append((i, k, dt.date(2024, 1, 1) + dt.timedelta(days=rng.randrange(60))))
    return out


def test_salted_lookup_equals_broadcast_lookup(spark):
    facts = spark.createDataFrame(_fact_rows(3000), "sales_id long, key string, day date")
    versions = []
    for k in ["HOT"] + [f"K{i}" for i in range(40)]:
        versions.append((k, 1, dt.date(2023, 1, 1), dt.date(2024, 1, 20)))
        versions.append((k, 2, dt.date(2024, 1, 21), dt.date(9999, 12, 31)))
    dim = spark.createDataFrame(versions, "key string, ver int, vf date, vt date")

    def cond(f, d):
        return (d["vf"] <= f["day"]) & (f["day"] <= d["vt"])

    def run(sizing):
        out = lookup(facts, dim, "key", "key", cond, ["ver", "vf", "vt"], ["sales_id"], sizing)
        return sorted((r["sales_id"], r["ver"]) for r in out.collect())

    broadcast = run(JoinSizing(broadcast_rows=10_000))
    salted = run(JoinSizing(broadcast_rows=0, hot_rows=100))
    assert broadcast == salted
    assert len(broadcast) == 3000
    brute = []
    vmap = {}
    for k, ver, vf, vt in versions:
        vmap.setdefault(k, []).append((ver, vf, vt))
    for sid, k, day in _fact_rows(3000):
        match = [ver for ver, vf, vt in vmap.get(k, []) if vf <= day <= vt]
        brute.append((sid, match[0] if match else None))
    assert broadcast == sorted(brute, key=lambda r: (r[0], r[1] is None, r[1]))


def test_no_part_of_a_hot_key_is_large(spark):
    third = F.when(F.col("id") % 3 == 0, "HOT").when(F.col("id") % 3 == 1, F.concat(F.lit("K"), F.col("id") % 500))
    facts = spark.range(60_000).select("id", third.alias("key"))
    hot = hot_keys(facts, "key", 1_000)
    assert [tuple(r) for r in hot.collect()] == [("HOT", 20)]
    parts = split_hot_keys(facts, "key", ["id"], hot).groupBy("key", "_salt").count()
    assert parts.agg(F.max("count")).first()[0] < 1_300 and parts.agg(F.sum("count")).first()[0] == 60_000


def test_the_ledger_is_not_moved_to_find_known_ids(spark, tmp_path):
    spark.range(100_000).withColumnRenamed("id", "sales_id").write.parquet(str(tmp_path / "ledger"))
    ledger = spark.read.parquet(str(tmp_path / "ledger"))
    lines = spark.createDataFrame([(5,), (7,), (7,), (100_000,)], "_sid bigint")
    few = already_staged(lines, ledger)
    plan = spark._jvm.PythonSQLUtils.explainString(few._jdf.queryExecution(), "formatted")
    assert "hashpartitioning" not in plan and "GreaterThanOrEqual(sales_id,5)" in plan
    assert sorted(r[0] for r in few.collect()) == [5, 7]
    many = already_staged(lines, ledger, JoinSizing(broadcast_rows=0))
    assert sorted(r[0] for r in many.join(lines, "_sid", "left_semi").collect()) == [5, 7]
    assert already_staged(lines.limit(0), ledger).isEmpty()


def test_versions_open_on_change_only(spark):
    kept = spark.createDataFrame([
        ("A", dt.date(2024, 1, 1), "x", dt.date(2020, 1, 1)),
        ("A", dt.date(2024, 1, 2), "x", dt.date(2020, 1, 1)),     # unchanged: no version
        ("A", dt.date(2024, 1, 5), None, dt.date(2020, 1, 1)),    # changed to NULL
        ("A", dt.date(2024, 1, 9), None, dt.date(2020, 1, 1)),    # NULL equals NULL
        ("B", dt.date(2024, 1, 3), "y", dt.date(2021, 1, 1)),
    ], "k string, batch_date date, attr string, start date")
    opened, closings = scd2.versions(kept, "k", ["attr", "start"], None, dt.date(2024, 1, 1), "start")
    got = sorted((r["k"], r["valid_from"], r["valid_to"], r["is_current"]) for r in opened.collect())
    assert got == [("A", dt.date(2020, 1, 1), dt.date(2024, 1, 4), False),
                   ("A", dt.date(2024, 1, 5), dt.date(9999, 12, 31), True),
                   ("B", dt.date(2024, 1, 3), dt.date(9999, 12, 31), True)]
    assert closings.count() == 0
    prior = spark.createDataFrame([("B", "y", dt.date(2021, 1, 1))], "k string, attr string, start date")
    later = spark.createDataFrame([("B", dt.date(2024, 2, 1), "z", dt.date(2021, 1, 1))],
                                  "k string, batch_date date, attr string, start date")
    opened, closings = scd2.versions(later, "k", ["attr", "start"], prior)
    assert [(r["k"], r["valid_to"]) for r in closings.collect()] == [("B", dt.date(2024, 1, 31))]
    assert [(r["valid_from"], r["is_current"]) for r in opened.collect()] == [(dt.date(2024, 2, 1), True)]
