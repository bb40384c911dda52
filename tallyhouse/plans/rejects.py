"""The stored table of rejected sales lines, which gained columns after its first load.

Files of the first load keep the form they were written in; the table is read with all its columns,
and those that a file lacks are NULL there.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FIRST_FORM = ("batch_date date, source_file string, line_no int, reject_reason string, sales_id string, "
              "tax_amount_raw string, net_amount_raw string")
ADDED = ("sales_id_raw string, quantity_raw string, gross_amount_raw string, discount_amount_raw string, "
         "transaction_ts_raw string")


def _names(columns: str) -> list[str]:
    return [c.split()[0] for c in columns.split(", ")]


def append_first_form(rejects: DataFrame, folder: str) -> None:
    """Store rejects in the first form, whose ``sales_id`` is the text as delivered."""
    (rejects.withColumn("sales_id", F.col("sales_id_raw")).select(*_names(FIRST_FORM))
            .write.mode("append").parquet(folder))


def append(rejects: DataFrame, folder: str) -> None:
    """Store rejects with the added columns; ``sales_id`` stays NULL."""
    (rejects.withColumn("sales_id", F.lit(None).cast("string"))
            .select(*_names(FIRST_FORM), *_names(ADDED)).write.mode("append").parquet(folder))


def read(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored reject, whichever form its file has."""
    return spark.read.schema(f"{FIRST_FORM}, {ADDED}").parquet(folder)


def store_by_load(rejects: DataFrame, first_load: dt.date | None, folder: str) -> DataFrame:
    """Store the first load's rejects in the first form and all later ones in the wide one."""
    first = F.col("batch_date").eqNullSafe(F.lit(first_load).cast("date"))
    append_first_form(rejects.where(first), folder)
    append(rejects.where(~first), folder)
    return read(rejects.sparkSession, folder)
