"""Rule-based quarantine: derive one reject reason per row, then split on it.

A single ``reject_reason`` column is derived once, from an ordered list of (reason, condition)
rules where the first rule that holds wins.  A condition that evaluates to NULL counts as not
holding, so the valid and rejected outputs always partition the input exactly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REASON = "reject_reason"


def first_reason(rules: Sequence[tuple[str, Column]]) -> Column:
    """The reason of the first rule whose condition is true, else NULL."""
    expr = None
    for reason, cond in rules:
        test = F.coalesce(cond, F.lit(False))
        expr = F.when(test, F.lit(reason)) if expr is None else expr.when(test, F.lit(reason))
    return expr if expr is not None else F.lit(None).cast("string")


def any_null(columns: Sequence[str]) -> Column:
    cond = F.lit(False)
    for c in columns:
        cond = cond | F.col(c).isNull()
    return cond


def classify(df: DataFrame, rules: Sequence[tuple[str, Column]]) -> DataFrame:
    """``df`` with ``reject_reason`` set by the first failing rule (NULL for a valid row)."""
    return df.withColumn(REASON, first_reason(rules))


def split_valid(classified: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid rows, rejected rows) of a classified DataFrame; together they are the input."""
    return (classified.where(F.col(REASON).isNull()),
            classified.where(F.col(REASON).isNotNull()))
