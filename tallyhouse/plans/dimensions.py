"""Dimension definitions: the calendar, column lists and unknown members."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.functions import calendar

CALENDAR_FIRST = dt.date(1970, 1, 1)
CALENDAR_LAST = dt.date(2035, 12, 31)
UNKNOWN_KEY = -1
UNKNOWN_ID = "UNKNOWN"
HISTORY_START = dt.date(1900, 1, 1)

DIM_DATE_COLUMNS = ("date_key", "full_date", "day_of_month", "day_name", "day_of_week",
                    "is_weekend", "month_num", "month_name", "quarter", "year", "fiscal_year",
                    "year_month")

STORE_ATTRS = ("store_name", "region", "ownership_model", "opening_date", "city", "state",
               "country", "latitude", "longitude", "store_status")
PRODUCT_TRACKED = ("product_name", "category", "subcategory", "brand", "launch_date", "mrp",
                   "tax_pct", "product_status", "last_price_revision")
CUSTOMER_TRACKED = ("customer_name", "dob", "gender", "kyc_type", "kyc_number", "onboard_date",
                    "status", "loyalty_tier", "city", "state", "country", "email", "phone",
                    "gdpr_opt_out")

DIM_STORE_COLUMNS = ("store_key", "store_id", *STORE_ATTRS)
DIM_PRODUCT_COLUMNS = ("product_key", "product_code", *PRODUCT_TRACKED,
                       "valid_from", "valid_to", "is_current")
DIM_CUSTOMER_COLUMNS = ("customer_key", "customer_id", *CUSTOMER_TRACKED,
                        "valid_from", "valid_to", "is_current")


def dim_date(spark: SparkSession, first: dt.date = CALENDAR_FIRST,
             last: dt.date = CALENDAR_LAST) -> DataFrame:
    """One row per day from ``first`` to ``last``: keys, padded names, ISO weekday, fiscal year.

    The days are generated with ``spark.range`` over the day count, so the rows are produced in
    parallel instead of by exploding one array in one task.
    """
    days = (last - first).days + 1
    d = F.date_add(F.lit(first), F.col("id").cast("int"))
    base = spark.range(0, days).select(d.alias("full_date"))
    fd = F.col("full_date")
    dow = calendar.iso_day_of_week(fd)
    return base.select(
        calendar.date_key(fd).alias("date_key"),
        fd,
        F.dayofmonth(fd).cast("int").alias("day_of_month"),
        calendar.padded_day_name(fd).alias("day_name"),
        dow.alias("day_of_week"),
        dow.isin(6, 7).alias("is_weekend"),
        F.month(fd).cast("int").alias("month_num"),
        calendar.padded_month_name(fd).alias("month_name"),
        F.quarter(fd).cast("int").alias("quarter"),
        F.year(fd).cast("int").alias("year"),
        calendar.fiscal_year(fd).alias("fiscal_year"),
        F.date_format(fd, "yyyy-MM").alias("year_month"),
    )


def unknown_member(spark: SparkSession, schema: StructType, values: dict) -> DataFrame:
    """A one-row DataFrame of ``schema`` with the given values and NULL elsewhere."""
    return spark.range(1).select(*[
        F.lit(values.get(f.name)).cast(f.dataType).alias(f.name) for f in schema.fields])


def unknown_values(dimension: str) -> dict:
    if dimension == "store":
        return {"store_key": UNKNOWN_KEY, "store_id": UNKNOWN_ID, "store_name": "Unknown Store"}
    history = {"valid_from": HISTORY_START, "valid_to": dt.date(9999, 12, 31), "is_current": True}
    if dimension == "product":
        return {"product_key": UNKNOWN_KEY, "product_code": UNKNOWN_ID,
                "product_name": "Unknown Product", **history}
    if dimension == "customer":
        return {"customer_key": UNKNOWN_KEY, "customer_id": UNKNOWN_ID,
                "customer_name": "Unknown Customer", **history}
    raise ValueError(dimension)
