"""Calendar attributes of a date column, all computed JVM-side."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NAME_WIDTH = 9  # day and month names are right-padded with spaces to this width ('Wednesday')


def date_key(d: Column) -> Column:
    """``yyyyMMdd`` as an integer."""
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def iso_day_of_week(d: Column) -> Column:
    """1 = Monday … 7 = Sunday."""
    return (F.weekday(d) + 1).cast("int")


def padded_day_name(d: Column) -> Column:
    return F.rpad(F.date_format(d, "EEEE"), NAME_WIDTH, " ")


def padded_month_name(d: Column) -> Column:
    return F.rpad(F.date_format(d, "MMMM"), NAME_WIDTH, " ")


def fiscal_year(d: Column) -> Column:
    """Fiscal years start in April: April 2024 … March 2025 is fiscal 2025."""
    return (F.year(d) + F.when(F.month(d) >= 4, 1).otherwise(0)).cast("int")
