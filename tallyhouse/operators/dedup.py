"""Keep one row per group by a total order, without a window over the group.

The winner of each group is found with ``min(struct(order…, identity…))``, a hash aggregate that
combines map-side: a group holding a third of all rows is reduced inside every map task before
the shuffle, so no single task ever sorts the hot group.  Rows are then marked by joining the
winners back on the row identity, which is unique and therefore evenly spread.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

IDENTITY = ("source_file", "line_no")


def nulls_first(c: Column | str) -> list[Column]:
    """Sort-key fields that order NULL before every value, independently of engine defaults."""
    col = F.col(c) if isinstance(c, str) else c
    return [col.isNotNull(), col]


def order_key(order: Sequence[Column | str], identity: Sequence[str] = IDENTITY) -> Column:
    fields: list[Column] = []
    for i, c in enumerate(order):
        for j, part in enumerate(nulls_first(c)):
            fields.append(part.alias(f"o{i}_{j}"))
    for c in identity:
        fields.append(F.col(c).alias(f"id_{c}"))
    return F.struct(*fields)


def winners(df: DataFrame, group: Sequence[str], order: Sequence[Column | str],
            identity: Sequence[str] = IDENTITY, extra: Sequence[str] = ()) -> DataFrame:
    """One row per group: the group columns and the identity of the smallest row.

    ``extra`` names columns that lead the order and are returned too (e.g. the batch date).
    """
    lead = [F.col(c) for c in extra]
    key = order_key([*lead, *order], identity)
    w = df.groupBy(*group).agg(F.min(key).alias("_w"))
    out = [*[F.col(g) for g in group],
           *[F.col(f"_w.id_{c}").alias(f"win_{c}") for c in identity]]
    out += [F.col(f"_w.o{i}_1").alias(f"win_{c}") for i, c in enumerate(extra)]
    return w.select(*out)


def mark_first(df: DataFrame, group: Sequence[str], order: Sequence[Column | str],
               flag: str = "is_first", identity: Sequence[str] = IDENTITY) -> DataFrame:
    """``df`` plus a boolean ``flag``: true for exactly one row of each group (the smallest)."""
    w = winners(df, group, order, identity)
    marks = w.select(*[F.col(f"win_{c}").alias(c) for c in identity]).withColumn(flag, F.lit(True))
    return (df.join(marks, list(identity), "left")
              .withColumn(flag, F.coalesce(F.col(flag), F.lit(False))))
