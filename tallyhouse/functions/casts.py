"""Typed readings of raw text.

Every cast is a ``try_cast``: ANSI mode is on, so a plain cast of bad text would fail the whole
job instead of producing a NULL that the quarantine rules can turn into a reason.  Casting text to
a decimal rounds half up (``1.005`` becomes ``1.01``) and yields NULL on overflow.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions import text


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_decimal(c: Column | str, precision: int, scale: int) -> Column:
    return _col(c).try_cast(f"decimal({precision},{scale})")


def to_int(c: Column | str) -> Column:
    return _col(c).try_cast("int")


def to_long(c: Column | str) -> Column:
    return _col(c).try_cast("bigint")


def iso_date(c: Column | str) -> Column:
    """A real calendar day written exactly ``yyyy-MM-dd``; anything else is NULL."""
    col = _col(c)
    return F.when(col.rlike(text.ISO_DATE), col.try_cast("date"))


def dmy_date(c: Column | str) -> Column:
    """A real calendar day written exactly ``dd-MM-yyyy``; anything else is NULL."""
    col = _col(c)
    return F.when(col.rlike(text.DMY_DATE), F.try_to_date(col, "dd-MM-yyyy"))


def loose_dmy_date(c: Column | str) -> Column:
    """A real day written day-month-year with one or two digit day and month."""
    col = _col(c)
    return F.when(col.rlike(text.DMY_LOOSE_DATE), F.try_to_date(col, "d-M-yyyy"))


def exact_timestamp(c: Column | str) -> Column:
    """Date, space or ``T``, time and an optional fraction, naming a real instant; else NULL."""
    col = _col(c)
    return F.when(col.rlike(text.TS_EXACT), col.try_cast("timestamp_ntz"))


def round_half_up(numerator: Column, denominator: Column, scale: int = 2) -> Column:
    """``round(numerator / denominator, scale)`` rounded once, half away from zero.

    Spark keeps only six fraction digits when a wide decimal is divided by a wide one, which can
    move a quotient within 5e-7 of a half-cent across it.  The operands are cast to widths whose
    quotient keeps at least sixteen fraction digits, far more than any cent total over a row
    count can need, so the result is the rounding of the true quotient.  A zero denominator
    gives NULL.
    """
    q = F.try_divide(numerator.cast("decimal(24,2)"), denominator.cast("decimal(18,0)"))
    return F.round(q, scale)
