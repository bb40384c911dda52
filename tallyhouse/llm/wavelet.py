"""Token ids of a corpus in wavelet matrices: compressed files that are read in place.

A shard's ids are kept as bit planes, the highest bit first. Each plane is ordered by the bits above
it, zeros before ones, so that ranks in the planes lead to any token, to the number of times an id
occurs before a position and to where it occurs, without unpacking the shard. The files are Parquet,
one row per shard, which any Spark cluster can write and read.
"""

from __future__ import annotations

import functools
import os
import re
import zlib
from array import array
from collections.abc import Iterator
from string import punctuation

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.llm.frames import table
from tallyhouse.session import scratch_folder

RANK_BLOCK = 4096
END = 2


class WaveletMatrix:
    """A sequence of whole numbers below 2 ** bits in bit planes with rank directories."""

    def __init__(self, size: int, planes: list[np.ndarray]):
        self.size, self.planes = size, planes
        self.ranks = [self._directory(p) for p in planes]
        self.zeros = [size - int(r[-1]) for r in self.ranks]

    @staticmethod
    def _directory(plane: np.ndarray) -> np.ndarray:
        """Ones before each block of RANK_BLOCK bits, and all of them."""
        ones = np.bitwise_count(plane).astype(np.int64)
        return np.append(0, np.cumsum(np.add.reduceat(ones, np.arange(0, len(ones), RANK_BLOCK // 8))
                                      if len(ones) else ones))

    @classmethod
    def encode(cls, values: np.ndarray, bits: int) -> WaveletMatrix:
        planes = []
        for b in range(bits - 1, -1, -1):
            ones = (values & values.dtype.type(1 << b)) != 0
            planes.append(np.packbits(ones))
            values = np.concatenate([values.compress(~ones), values.compress(ones)])
        return cls(len(values), planes)

    def decode(self) -> np.ndarray:
        """All values, in order."""
        kind = np.uint16 if len(self.planes) <= 16 else np.uint32
        values = np.zeros(self.size, kind)
        for b, (plane, zeros) in enumerate(zip(reversed(self.planes), reversed(self.zeros))):
            ones = np.unpackbits(plane, count=self.size).view(bool)
            above = np.empty_like(values)
            above[np.flatnonzero(~ones)] = values[:zeros]
            above[np.flatnonzero(ones)] = values[zeros:] | kind(1 << b)
            values = above
        return values

    def _rank(self, level: int, at: int) -> int:
        """Ones before position ``at`` of a plane."""
        block = at // RANK_BLOCK
        plane, low = self.planes[level], block * RANK_BLOCK // 8
        whole = int(np.bitwise_count(plane[low : at // 8]).sum())
        part = int(plane[at // 8]) >> (8 - at % 8) if at % 8 else 0
        return int(self.ranks[level][block]) + whole + part.bit_count()

    def _select(self, level: int, one: bool, k: int) -> int:
        """Position of the k-th one or zero of a plane, counted from 0."""
        low, high = 0, self.size
        while low < high:
            middle = (low + high) // 2
            ones = self._rank(level, middle + 1)
            low, high = (low, middle) if (ones if one else middle + 1 - ones) > k else (middle + 1, high)
        return low

    def access(self, at: int) -> int:
        """The value at a position."""
        value = 0
        for level, zeros in enumerate(self.zeros):
            ones = self._rank(level, at)
            bit = self._rank(level, at + 1) - ones
            at = zeros + ones if bit else at - ones
            value = value << 1 | bit
        return value

    def _range(self, value: int, end: int) -> tuple[int, int]:
        low, high = 0, end
        for level, zeros in enumerate(self.zeros):
            a, b = self._rank(level, low), self._rank(level, high)
            low, high = ((zeros + a, zeros + b) if value >> (len(self.planes) - 1 - level) & 1
                         else (low - a, high - b))
        return low, high

    def count(self, value: int, end: int | None = None) -> int:
        """How often a value comes before position ``end`` (the size, if none is given)."""
        low, high = self._range(value, self.size if end is None else end)
        return high - low

    def find(self, value: int, k: int) -> int:
        """Position of the k-th occurrence of a value, counted from 0."""
        low, high = self._range(value, self.size)
        if not 0 <= k < high - low:
            raise IndexError(k)
        at = low + k
        for level in range(len(self.planes) - 1, -1, -1):
            one = bool(value >> (len(self.planes) - 1 - level) & 1)
            at = self._select(level, one, at - self.zeros[level] if one else at)
        return at


_LINE = "\n"
#: Characters encoded at once. No token reaches from one word over a space into the next.
AT_ONCE = 1 << 20
_BETWEEN_WORDS = re.compile(r"(?<=\w) (?=\w)")


def text_parts(text: str) -> Iterator[str]:
    """The text in parts that end between words; joined by spaces they are the text.

    A text without a space between letters or digits stays whole.
    """
    at = 0
    while len(text) - at > AT_ONCE and (cut := _BETWEEN_WORDS.search(text, at + AT_ONCE)):
        yield text[at : cut.start()]
        at = cut.end()
    yield text[at:]


class Encoder:
    """Token ids of texts by a byte-level BPE file, remembering the words it has encoded.

    The vocabulary's pre-tokenizer starts a new token at a space before a visible character and at a
    single line feed, so a text's ids are those of its words, each with the space or line feed before
    it. Texts with any other white space, or with what may be a special token, are encoded whole.
    """

    def __init__(self, path: str, remembered: int = 800_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer, self.remembered = Tokenizer.from_file(path), remembered
        self.line, = self._ids([_LINE])[0].tolist()
        self.known: dict[str, bytes] = {}
        self.parts: dict[str, bytes] = {}
        self.split = self.tokenizer.pre_tokenizer.pre_tokenize_str
        self.space = self.split(" a")[0][0][0]
        self.letters: dict[str, str] = {}

    def _ids(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, np.uint32)
                for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _part(self, part: str) -> bytes:
        """Ids of one piece as the pre-tokenizer writes it."""
        ids = self.parts.get(part)
        if ids is None:
            ids = self.parts[part] = array("I", [t.id for t in self.tokenizer.model.tokenize(part)]).tobytes()
        return ids

    def _letters(self, word: str) -> str:
        """A word of letters as the pre-tokenizer writes it."""
        if not word.isascii():
            for c in set(word).difference(self.letters):
                self.letters[c] = self.split(c)[0][0]
            word = "".join([self.letters[c] for c in word])
        return word

    def _learn(self, words: list[str]) -> None:
        """Encode new words.

        Letters with punctuation after them, or none, are two pieces that the model encodes at once.
        Other words are encoded together, a line each. Words that began a line keep its line feed.
        """
        line, rest = np.uint32(self.line).tobytes(), []
        for word in words:
            first = word[0] == _LINE
            plain = word[1:] if first else word
            letters = plain.rstrip(punctuation)
            if letters.isalpha() and (letters.isascii() or letters.isprintable()):
                ids = self._part(self._letters(letters) if first else self.space + self._letters(letters))
                if len(letters) < len(plain):
                    ids += self._part(plain[len(letters):])
                self.known[word] = line + ids if first else ids
            else:
                rest.append(word)
        for at in range(0, len(rest), 4096):
            some = rest[at : at + 4096]
            ids = self._ids(["".join([w if w[0] == _LINE else f"\n {w}" for w in some])])[0]
            begins = np.flatnonzero(ids == self.line)
            raw, ends = ids.tobytes(), [*(4 * begins[1:]).tolist(), 4 * len(ids)]
            for word, begin, end in zip(some, (4 * begins).tolist(), ends, strict=True):
                self.known[word] = raw[begin if word[0] == _LINE else begin + 4 : end]

    def __call__(self, texts: list[str | None], lead: str = "") -> list[np.ndarray]:
        """Each text's ids; null counts as empty. ``lead``, a space or nothing, comes before each text."""
        if any(len(t or "") > AT_ONCE for t in texts):
            return [self._long(t, lead) if len(t or "") > AT_ONCE else self._short([t], lead)[0] for t in texts]
        return self._short(texts, lead)

    def _long(self, text: str, lead: str) -> np.ndarray:
        """Ids of a text that is encoded part by part."""
        return np.concatenate([self._short([part], " " if i else lead)[0] for i, part in enumerate(text_parts(text))])

    def _short(self, texts: list[str | None], lead: str) -> list[np.ndarray]:
        if len(self.known) > self.remembered:
            self.known.clear()
            self.parts.clear()
        split: list[list[str] | None] = []
        for text in texts:
            lines = (text or "").replace(_LINE, " \n") if lead else f"\n{text or ''}".replace(_LINE, " \n")[1:]
            words = lines.split(" ")
            visible = lines.split()
            plain = (len(words) == len(visible) and "<|" not in lines
                     and sum(map(len, visible)) + len(words) - 1 + lines.count(_LINE) == len(lines))
            split.append(words if plain else None)
        whole = iter(self._ids([lead + (t or "") for t, words in zip(texts, split) if words is None]))
        self._learn(list(set().union(*filter(None, split)).difference(self.known)))
        known, first = self.known, 0 if lead else 1
        return [next(whole) if words is None
                else np.frombuffer(b"".join([known[w] for w in words]), np.uint32)[first:] for words in split]


@functools.lru_cache(maxsize=1)
def encoder(path: str) -> Encoder:
    """The process's encoder for a tokenizer file."""
    return Encoder(path)


def write_shards(documents: DataFrame, path: str, tokenizer: str, id: str = "doc_id", text: str = "text",
                 end: int = END, bits: int = 16, shard_ids: int = 1 << 21) -> None:
    """Encode all texts and write their ids, in ascending order of ``id``, as shards at ``path``.

    Each text's ids are followed by ``end``. A shard holds whole documents, about ``shard_ids`` ids,
    and its row has ``part`` and ``shard`` (their order is the documents' order), ``documents`` (ids and
    token counts), ``size`` and ``planes``. Null ids come first; null texts have the end id alone. Rows
    that repeat an id stay apart. An empty table gives no shard.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        names: list[int] = []
        size = shard = 0

        def close() -> pa.RecordBatch:
            values = np.concatenate(held)
            matrix = WaveletMatrix.encode(values.astype(np.uint16 if bits <= 16 else np.uint32), bits)
            return pa.RecordBatch.from_arrays([
                pa.array([shard], pa.int32()), pa.array([names], pa.list_(pa.int64())),
                pa.array([[len(x) for x in held]], pa.list_(pa.int64())), pa.array([len(values)], pa.int64()),
                pa.array([[zstandard.compress(p.tobytes(), 1) for p in matrix.planes]], pa.list_(pa.binary()))],
                names=["shard", "ids", "counts", "size", "planes"])

        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                for name, ids in zip(part.column(0).to_pylist(), encoder(tokenizer)(part.column(1).to_pylist())):
                    names.append(name)
                    held.append(np.append(ids, np.uint32(end)))
                    size += len(held[-1])
                    if size >= shard_ids:
                        yield close()
                        held, names, size, shard = [], [], 0, shard + 1
        if held:
            yield close()

    (documents.select(F.col(id).cast("long"), text).repartitionByRange(id).sortWithinPartitions(id)
              .mapInArrow(run, "shard int, ids array<long>, counts array<long>, size long, planes array<binary>")
              .withColumn("part", F.spark_partition_id()).write.parquet(path))


def read_shard(size: int, planes: list[bytes]) -> WaveletMatrix:
    """The matrix of one written row."""
    return WaveletMatrix(size, [np.frombuffer(zstandard.decompress(p), np.uint8) for p in planes])


def token_index(spark: SparkSession, path: str) -> DataFrame:
    """What the shards at ``path`` hold, read back from them.

    One row per document, in no set order: ``doc_id``, ``start`` (ids of all documents before it),
    ``n_tokens`` and ``ids_crc32`` over its ids as little-endian unsigned 32-bit integers.
    """
    shards = spark.read.parquet(path)
    before = Window.orderBy("part", "shard").rowsBetween(Window.unboundedPreceding, -1)
    offsets = shards.select("part", "shard", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("start"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                values = read_shard(row["size"], row["planes"]).decode().astype("<u4")
                ends = np.cumsum(row["counts"])
                starts = ends - row["counts"]
                yield pa.RecordBatch.from_arrays([
                    pa.array(row["ids"], pa.int64()), pa.array([row["part"]] * len(ends), pa.int32()),
                    pa.array([row["shard"]] * len(ends), pa.int32()), pa.array(starts, pa.int64()),
                    pa.array(row["counts"], pa.int64()),
                    pa.array([zlib.crc32(values[a:b]) for a, b in zip(starts, ends)], pa.int64())],
                    names=["doc_id", "part", "shard", "inside", "n_tokens", "ids_crc32"])

    read = shards.mapInArrow(run, "doc_id long, part int, shard int, inside long, n_tokens long, ids_crc32 long")
    return read.join(offsets, ["part", "shard"]).select(
        "doc_id", (F.col("start") + F.col("inside")).alias("start"), "n_tokens", "ids_crc32")


def default_tokenizer() -> str:
    """The byte-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def document_tokens(spark: SparkSession, folder: str, documents: DataFrame | None = None) -> DataFrame:
    """Encode all documents, write their ids as shards, and list what the shards hold."""
    path = scratch_folder(spark, "tokens")
    write_shards(table(spark, folder, "documents") if documents is None else documents, path,
                 default_tokenizer())
    return token_index(spark, path)
