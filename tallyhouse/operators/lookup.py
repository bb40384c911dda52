"""Left lookups of large fact rows into dimensions, safe against hot keys.

Sales concentrate on a few keys (one store can carry a third of all lines), and guests have no
customer at all.  A plain shuffle join would send every row of a hot key, or every NULL key, to
one task.  ``lookup`` therefore:

* broadcasts the dimension only after counting it against ``broadcast_rows``; a broadcast join
  never shuffles the fact, so hot and NULL keys cost nothing there;
* otherwise joins on the key plus a salt: a key with more than ``hot_rows`` fact rows is split into as many
  parts as keep each near that number, and its dimension rows are copied once per part.  The parts per hot key
  come from a map-side-combined count that stays a DataFrame; there are at most ``fact rows / hot_rows`` such
  keys, so it is broadcast.  Rows with a NULL key match nothing and are spread freely.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class JoinSizing:
    broadcast_rows: int = 2_000_000   # largest dimension broadcast to every executor
    hot_rows: int = 1_000_000         # fact rows of one key that a task should take


DEFAULT_SIZING = JoinSizing()


def few(rows: DataFrame, sizing: JoinSizing = DEFAULT_SIZING) -> DataFrame:
    """``rows``, to be broadcast if there are few enough, so that a large table joined to them stays where it is.

    They are counted first and should be cached or written.
    """
    return F.broadcast(rows) if rows.count() <= sizing.broadcast_rows else rows


def lookup(facts: DataFrame, dim: DataFrame, fact_key: str, dim_key: str,
           condition: Callable[[DataFrame, DataFrame], Column] | None,
           dim_columns: Sequence[str], salt_of: Sequence[str],
           sizing: JoinSizing = DEFAULT_SIZING) -> DataFrame:
    """``facts`` left-joined to ``dim`` on ``fact_key == dim_key`` and ``condition``.

    ``condition(facts, dim)`` adds the residual predicate (e.g. a validity interval); the equality
    keeps the join a hash join.  ``dim_columns`` are the dimension columns to bring along (they
    must not clash with fact columns).  ``salt_of`` names fact columns that identify a row, used to
    spread hot keys.  The result has exactly one row per fact row when at most one dimension row
    matches each fact row.
    """
    d = dim.select(F.col(dim_key).alias("_dk"), *dim_columns)

    def on(f: DataFrame, dd: DataFrame) -> Column:
        eq = f[fact_key] == dd["_dk"]
        return eq if condition is None else eq & condition(f, dd)

    if d.count() <= sizing.broadcast_rows:
        bd = F.broadcast(d)
        return facts.join(bd, on(facts, bd), "left").drop("_dk")

    hot = hot_keys(facts, fact_key, sizing.hot_rows)
    f = split_hot_keys(facts, fact_key, salt_of, hot)
    dd = (d.join(F.broadcast(hot), d["_dk"] == hot["_hot"], "left")
           .withColumn("_part", F.explode(F.sequence(F.lit(0).cast("bigint"), F.coalesce("_parts", F.lit(1)) - 1)))
           .drop("_hot", "_parts"))
    return (f.join(dd, on(f, dd) & (f["_salt"] == dd["_part"]), "left")
             .drop("_dk", "_salt", "_part"))


def hot_keys(facts: DataFrame, key: str, hot_rows: int) -> DataFrame:
    """Keys with more than ``hot_rows`` rows (``_hot``) and the number of parts to split each into (``_parts``)."""
    counts = facts.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("_hot")).agg(F.count("*").alias("_n"))
    return counts.where(F.col("_n") > hot_rows).select("_hot", F.ceil(F.col("_n") / hot_rows).alias("_parts"))


def split_hot_keys(facts: DataFrame, key: str, salt_of: Sequence[str], hot: DataFrame) -> DataFrame:
    """``facts`` with ``_salt``, the part of its key that each row falls into (0 if the key isn't split)."""
    spread = F.xxhash64(*salt_of)
    return (facts.join(F.broadcast(hot), facts[key] == hot["_hot"], "left")
                 .withColumn("_salt", F.when(F.col(key).isNull(), spread)
                                       .otherwise(F.pmod(spread, F.coalesce("_parts", F.lit(1)))))
                 .drop("_hot", "_parts"))
