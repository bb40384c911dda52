"""Document fingerprints from closed syncmers, with DataFrame functions alone.

A run of k words is a closed syncmer if the smallest of its words' hashes is at its first or last
place. Whether a run is chosen depends on the run alone, so a passage keeps its anchors wherever it
is copied to. About two of k runs are chosen, and never more than k - 1 words lie between the
beginnings of two that follow each other.

A fingerprint is the text's anchors in order, parted by spaces: eight hex digits of the run's hash, then
the distance in words from the anchor before. It grows with the text, so that a short passage shows in a
long one, and two fingerprints are compared by neighbouring anchors at the same distance.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_LARGEST = (1 << 63) - 1
_GAPS = "[\\x20\\x09-\\x0D]+"


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), use)[0]


def fingerprint(text: Column, k: int = 5) -> Column:
    """The fingerprint of a text; null for null.

    A text of fewer than k words, an empty one included, is one anchor. k is at least 3.
    """
    hashes = F.transform(F.split(text, _GAPS), lambda w: F.xxhash64(w))
    return _let(_let(hashes, lambda words: F.when(words.isNotNull(), _chosen(words, k))), _written)


def _chosen(words: Column, k: int) -> Column:
    """Anchors among the hashes of a text's words: ``at``, the first word's number, and ``hash``."""
    def run(i: Column) -> list[Column]:
        return [F.get(words, i + j) for j in range(k)]

    def is_closed(i: Column) -> Column:
        first, *inner, last = run(i)
        return F.least(first, last) <= F.least(*inner, F.lit(_LARGEST))

    places = F.filter(F.sequence(F.lit(0), F.greatest(F.size(words) - k, F.lit(0))), is_closed)
    anchors = F.transform(places, lambda i: F.struct(i.alias("at"), F.xxhash64(*run(i)).alias("hash")))
    whole = F.array(F.struct(F.lit(0).alias("at"), F.xxhash64(words).alias("hash")))
    return _let(anchors, lambda found: F.when(F.size(found) > 0, found).otherwise(whole))


def _written(anchors: Column) -> Column:
    """Anchors as text."""
    def entry(anchor: Column, before: Column) -> Column:
        digits = F.hex(anchor["hash"].bitwiseAND(F.lit(0xFFFFFFFF)) + F.lit(1 << 32))  # a one, then eight digits
        return F.concat(F.substring(digits, 2, 8), (anchor["at"] - F.coalesce(before["at"], F.lit(0))).cast("string"))

    before = F.concat(F.array(F.lit(None)), F.slice(anchors, F.lit(1), F.size(anchors) - 1))
    return F.lower(F.array_join(F.zip_with(anchors, before, entry), " "))


def likeness(a: Column, b: Column) -> Column:
    """Share of neighbouring anchors that two fingerprints have in common at the same distance, from 0 to 1.

    A text's only anchor counts as a pair by itself.
    """
    return F.transform(F.array(F.struct(_pairs(a).alias("a"), _pairs(b).alias("b"))), lambda x: F.size(
        F.array_intersect(x["a"], x["b"])) / F.size(F.array_union(x["a"], x["b"])))[0]


def _pairs(fingerprint: Column) -> Column:
    """A hash of each anchor, the next one and the words between their beginnings."""
    def pairs(anchors: Column) -> Column:
        following = F.slice(anchors, F.lit(2), F.size(anchors) - 1)
        found = F.zip_with(anchors, following, lambda x, y: F.when(
            y.isNotNull(), F.xxhash64(F.substring(x, 1, 8), y)))
        return F.when(F.size(anchors) > 1, F.array_compact(found)).otherwise(F.transform(anchors, lambda x: F.xxhash64(x)))

    return F.transform(F.array(F.split(fingerprint, " ")), pairs)[0]
