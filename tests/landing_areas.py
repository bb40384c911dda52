"""Where the landing areas of the tests lie, and how rows of two engines compare."""

from __future__ import annotations

import datetime as dt
import decimal
import os


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


def landing_root(name: str) -> str:
    return os.path.join(data_dir(), name)


def normalize(value):
    """Comparable form of a cell from Spark or DuckDB."""
    if isinstance(value, decimal.Decimal):
        return value.normalize() if value == value.to_integral() else value.quantize(decimal.Decimal("1.0000000000")).normalize()
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    if isinstance(value, bool):
        return value
    return value


def normalize_rows(rows) -> list[tuple]:
    return sorted((tuple(normalize(v) for v in r) for r in rows), key=repr)
