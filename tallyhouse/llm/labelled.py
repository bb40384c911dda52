"""Documents with their labels, and the rows a classifier may learn from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def training_rows(documents: DataFrame, labels: DataFrame, label: str, allowed: Column, most: int,
                  id: str = "doc_id", text: str = "text") -> DataFrame:
    """``text`` and ``label`` of at most ``most`` labelled documents for which ``allowed`` holds.

    The rows are those with the smallest hashes of their ids, so that the same tables give the same
    sample. Labels that are null, and ids with labels that differ, are left out.
    """
    marked = (labels.where(F.col(label).isNotNull()).groupBy(F.col(id).alias("_id"))
                    .agg(F.min(label).alias("_label"), F.max(label).alias("_other"))
                    .where("_label = _other").where(allowed)
                    .orderBy(F.xxhash64("_id"), "_id").limit(most))
    return (documents.select(F.col(id).alias("_id"), F.col(text).alias("text"))
                     .join(F.broadcast(marked.select("_id", F.col("_label").alias("label"))), "_id"))
