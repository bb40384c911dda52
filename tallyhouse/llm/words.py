"""Word hashes of whole Arrow text columns, computed with numpy inside a task.

A word is a run of bytes that are not separators, with A-Z lower-cased. The bytes of all texts of
a batch are hashed together, so the cost per word is a few array operations, and memory stays
bounded however long a single text is.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: White space of the corpus: space, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[32, 9, 10, 11, 12, 13]] = True
#: Everything below U+0080 that is neither a digit nor a letter.
NOT_ALPHANUMERIC = np.array(
    [i < 128 and not chr(i).isalnum() for i in range(256)], bool
)

_LOWER = np.arange(256, dtype=np.uint64)
_LOWER[65:91] += np.uint64(32)
_LOWER += np.uint64(1)

_BLOCK = 1 << 20
_BASE = 0x9E3779B97F4A7C15 | 1
_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, n: int) -> np.ndarray:
    """base ** 0..n-1 modulo 2 ** 64, kept for the next batch."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        steps = np.full(n, base & 0xFFFFFFFFFFFFFFFF, np.uint64)
        steps[0] = 1
        have = _powers[base] = np.multiply.accumulate(steps)
    return have


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection), so that equal values alone collide."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class Words:
    """The words of a batch of texts, in order."""

    hashes: np.ndarray  #: uint64, one per word
    texts: np.ndarray  #: int64, index of the word's text in the batch
    starts: np.ndarray  #: int64, first byte of the word in its text
    ends: np.ndarray  #: int64, byte after the word in its text
    count: int  #: texts in the batch

    def bounds(self) -> np.ndarray:
        """Where each text's words begin; one entry more than there are texts."""
        return np.searchsorted(self.texts, np.arange(self.count + 1))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column and each text's offsets in them; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    _, offsets, data = column.buffers()
    n = len(column)
    if not n:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + n + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[at[0] : at[-1]], at - at[0]


def hash_words(column: pa.Array, separators: np.ndarray = WHITE_SPACE) -> Words:
    """Hash every word of every text.

    separators: 256 flags, True for bytes that end a word. Texts that are null or empty have no
    words. Long texts are hashed in blocks that end between words.
    """
    return hash_runs(*text_bytes(column), separators)


def hash_runs(raw: np.ndarray, at: np.ndarray, separators: np.ndarray = WHITE_SPACE) -> Words:
    """``hash_words`` over the bytes of all texts and each text's offsets in them."""
    size = len(raw)
    gap = np.ones(size + 1, bool)
    np.take(separators, raw, out=gap[:size])
    inner = at[1:-1]
    begins = ~gap[:size]
    begins[1:] &= gap[: size - 1] if size else begins[1:]
    inside = inner[inner < size]
    begins[inside] = ~gap[inside]
    starts = np.flatnonzero(begins)
    closes = ~gap[:size]
    closes[: size - 1] &= gap[1:size] if size else closes[: size - 1]
    last = inner[inner > 0] - 1
    closes[last] = ~gap[last]
    ends = np.flatnonzero(closes) + 1
    hashes = np.empty(len(starts), np.uint64)
    first = 0
    while first < len(starts):
        limit = starts[first] + _BLOCK
        to = max(first + 1, int(np.searchsorted(ends, limit, "right")))
        low, high = starts[first], ends[to - 1]
        n = int(high - low)
        up = _power_table(_BASE, max(n + 1, _BLOCK + 1))
        down = _power_table(pow(_BASE, -1, 1 << 64), max(n + 1, _BLOCK + 1))
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(_LOWER[raw[low:high]] * up[:n], out=sums[1:])
        s, e = starts[first:to] - low, ends[first:to] - low
        hashes[first:to] = (sums[e] - sums[s]) * down[s] + (e - s).astype(np.uint64)
        first = to
    texts = np.searchsorted(at, starts, "right") - 1
    return Words(mix(hashes), texts, starts - at[texts], ends - at[texts], len(at) - 1)
