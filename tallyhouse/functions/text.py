"""Text-shape tests on raw feed fields.

Patterns end in ``\\z`` (end of text) rather than ``$``, which in Java regular expressions also
matches just before a final newline; a quantity of ``"1\\n"`` must not pass as a number.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Shapes the feed rules and profiling checks test, as whole-text regular expressions.
UINT = r"^\d+\z"                                   # unsigned integer
UDEC = r"^\d+(\.\d+)?\z"                           # unsigned decimal
SDEC = r"^-?\d+(\.\d+)?\z"                         # signed decimal
ISO_DATE = r"^\d{4}-\d{2}-\d{2}\z"                 # yyyy-MM-dd
DMY_DATE = r"^\d{2}-\d{2}-\d{4}\z"                 # dd-MM-yyyy
DMY_SLASH_DATE = r"^\d{2}/\d{2}/\d{4}\z"           # dd/MM/yyyy
DMY_LOOSE_DATE = r"^\d{1,2}-\d{1,2}-\d{4}\z"       # d-M-yyyy, one or two digit day and month
TS_PREFIX = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}"      # starts like a full timestamp
TS_EXACT = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?\z"
ISO_PREFIX = r"^\d{4}-\d{2}-\d{2}"
DMY_PREFIX = r"^\d{2}-\d{2}-\d{4}"
MMSS = r"^\d{2}:\d{2}(\.\d+)?\z"                   # truncated mm:ss.f time
SIGNED_INT = r"^-?\d+\z"
EMAIL = r"^[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}\z"


def matches(c: Column | str, pattern: str) -> Column:
    """True when the text matches ``pattern``; NULL stays NULL (three-valued)."""
    col = F.col(c) if isinstance(c, str) else c
    return col.rlike(pattern)


def fails(c: Column | str, pattern: str) -> Column:
    """True only for a present value that does not match: NULL is neither valid nor invalid."""
    col = F.col(c) if isinstance(c, str) else c
    return col.isNotNull() & ~col.rlike(pattern)


def is_blank(c: Column | str) -> Column:
    """NULL or the empty string; a value of spaces is not blank."""
    col = F.col(c) if isinstance(c, str) else c
    return col.isNull() | (col == F.lit(""))


def null_if_empty(c: str) -> Column:
    """The landing rule: an empty field is NULL, everything else is kept exactly as delivered."""
    return F.when(F.col(c) == F.lit(""), F.lit(None).cast("string")).otherwise(F.col(c)).alias(c)


def csv_field_count(line: Column) -> Column:
    """Number of fields in one CSV record: commas outside double-quoted fields, plus one.

    Doubled quotes go first, so that what is left of a quoted field has no quote inside and a plain
    character class matches it, however long it is.
    """
    unquoted = F.regexp_replace(F.replace(line, F.lit('""'), F.lit("")), '"[^"]*"', "")
    return F.size(F.split(unquoted, ",", -1))
