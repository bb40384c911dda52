"""Token ids of two tokenizers aligned over the same texts.

A byte-level BPE vocabulary (A) and a SentencePiece one (B) cut a text into tokens of different length.
Both encode the whole text. Where both start a token with a space at the same byte, the text falls into
windows, mostly single words, which recur so often that each pair of id tuples is aligned once and
remembered. Counted over a corpus, the links say which B token stands for which A token, for instance to
carry embeddings from one vocabulary to the other.
"""

from __future__ import annotations

import functools
import json
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.frames import pieces, table
from tallyhouse.llm.wavelet import default_tokenizer, text_parts
from tallyhouse.session import settle

#: Id pairs whose counts are sent to every task, at most; they take about 16 bytes each.
COMMON_PAIRS = 1 << 19
#: Rows whose links are looked up at once.
WEIGHED_ROWS = 500


def byte_level(token: str) -> bytes:
    """The bytes of a byte-level entry, which writes each byte as a visible character.

    Visible Latin-1 characters stand for themselves; the other bytes, in order, for U+0100 and on.
    """
    return bytes(_bytes_of_characters()[c] for c in token)


@functools.cache
def _bytes_of_characters() -> dict[str, int]:
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


#: Where a byte-level vocabulary may cut a text before it merges bytes.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class ByteEncoder:
    """Token ids by a byte-level BPE file in which ids follow the order of the merges.

    Such a file can be run by rank, which is several times faster than by its list of merges. The names of
    special tokens are ordinary text.
    """

    def __init__(self, path: str):
        from tiktoken import Encoding

        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        vocabulary, special = content["model"]["vocab"], {t["content"] for t in content["added_tokens"]}
        merges = [m if isinstance(m, list) else m.split(" ") for m in content["model"]["merges"]]
        order = [vocabulary["".join(m)] for m in merges]
        if order != sorted(order):
            raise ValueError(f"{path}: ids do not follow the order of the merges")
        self.size = max(vocabulary.values()) + 1
        self.spelt = [b""] * self.size
        for token, i in vocabulary.items():
            if token not in special:
                self.spelt[i] = byte_level(token)
        self.encoding = Encoding("file", pat_str=_SPLIT, special_tokens={},
                                 mergeable_ranks={token: i for i, token in enumerate(self.spelt) if token})

    def __call__(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(self.encoding.encode_ordinary(t), np.uint32) for t in texts]


@dataclass(frozen=True)
class Aligned:
    """One text's tokens and how they meet; a text without tokens has zeros and nothing else."""

    n_a: int = 0
    n_b: int = 0
    groups: str = ""
    links: bytes = b""


class PieceEncoder:
    """Token ids of texts by a SentencePiece model, remembering the words it has encoded.

    The model puts a space before a text. Where no piece holds a space after another character, words with
    one space between them have ids of their own; other texts are encoded whole.
    """

    def __init__(self, path: str, remembered: int = 200_000):
        from sentencepiece import SentencePieceProcessor

        self.model, self.remembered = SentencePieceProcessor(model_file=path), remembered
        self.pieces = [self.model.id_to_piece(i) for i in range(self.model.vocab_size())]
        self.by_word = not any(re.search("[^▁]▁", piece) for piece in self.pieces)
        self.known: dict[str, bytes] = {}

    def _ids(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(ids, np.uint32) for ids in self.model.encode(texts, num_threads=1)]

    def __call__(self, texts: list[str]) -> list[np.ndarray]:
        if len(self.known) > self.remembered:
            self.known.clear()
        split = [t.split(" ") if self.by_word and "  " not in t and t.strip(" ") == t else None for t in texts]
        new = list(set().union(*filter(None, split)).difference(self.known))
        self.known.update(zip(new, [ids.tobytes() for ids in self._ids(new)]))
        whole = iter(self._ids([t for t, words in zip(texts, split) if words is None]))
        return [next(whole) if words is None else np.frombuffer(b"".join(map(self.known.__getitem__, words)), np.uint32)
                for words in split]


class Aligner:
    """Aligns texts by two tokenizer files, remembering the windows it has aligned.

    A window is kept under its A ids and B ids, the latter raised by the size of A. With it go its groups, its
    links (each A id * size of B + B id) and the text that it spells, null if the two spell different ones.
    """

    def __init__(self, path_a: str, path_b: str, remembered: int = 200_000):
        self.encode_a, self.encode_b = ByteEncoder(path_a), PieceEncoder(path_b, remembered)
        model = self.encode_b.model
        self.size_a, self.size_b = self.encode_a.size, model.vocab_size()
        self.spelt = self.encode_a.spelt + [bytes([int(piece[3:5], 16)]) if model.is_byte(i) else piece.replace("▁", " ").encode()
                                            for i, piece in enumerate(self.encode_b.pieces)]
        self.lengths = np.array([len(t) for t in self.spelt])
        self.spaced = np.array([t[:1] == b" " for t in self.spelt])
        self.written = [f"{i}{end}" for size in (self.size_a, self.size_b) for i in range(size) for end in ",|;\n"]
        self.number = link_type(self.size_a, self.size_b)
        self.remembered: int = remembered
        self.windows: dict[bytes, tuple[str, bytes, bytes | None]] = {}

    def __call__(self, texts: list[str | None]) -> list[Aligned]:
        """Align each text, with a space before it; null and empty texts have no tokens."""
        parts = [(at, part) for at, text in enumerate(texts) if text for part in text_parts(text)]
        found = [Aligned()] * len(texts)
        if not parts:
            return found
        both = [self.encode_a([f" {p}" for _, p in parts]),
                [ids + np.uint32(self.size_a) for ids in self.encode_b([p for _, p in parts])]]
        raw = [f" {p}".encode() for _, p in parts]
        # Parts of another length are altered; without them, both vocabularies' tokens keep in step.
        same = [i for i, text in enumerate(raw) if all(self.lengths[ids[i]].sum() == len(text) for ids in both)]
        windows, bounds = self._windows(*[np.concatenate([np.zeros(0, np.uint32), *(ids[i] for i in same)]) for ids in both],
                                        np.cumsum([0, *(len(raw[i]) for i in same)]))
        aligned = {}
        for i, low, high in zip(same, bounds, bounds[1:]):
            groups, links, spelt = zip(*windows[low:high])
            if None not in spelt and b"".join(spelt) == raw[i]:
                aligned[i] = Aligned(len(both[0][i]), len(both[1][i]), ";".join(groups), b"".join(links))
        of_text: dict[int, list[Aligned | None]] = {}
        for i, (at, _) in enumerate(parts):
            of_text.setdefault(at, []).append(aligned.get(i))
        for at, some in of_text.items():
            if None not in some:
                found[at] = some[0] if len(some) == 1 else Aligned(
                    sum(x.n_a for x in some), sum(x.n_b for x in some), ";".join([x.groups for x in some]),
                    b"".join([x.links for x in some]))
        return found

    def _windows(self, a: np.ndarray, b: np.ndarray, parts: np.ndarray) -> tuple[list[tuple], list[int]]:
        """All windows of tokens that spell parts of equal length, and where each part's windows begin.

        A window begins where tokens of both vocabularies begin with a space.
        """
        starts = [np.cumsum(self.lengths[ids]) - self.lengths[ids] for ids in (a, b)]
        anchor = np.zeros((2, parts[-1] + 1), bool)
        for k, ids in enumerate((a, b)):
            anchor[k, starts[k][self.spaced[ids]]] = True
        anchor = anchor[0] & anchor[1]
        anchor[parts] = True
        of_window = np.cumsum(anchor) - 1
        tokens = np.concatenate([a, b])[np.argsort(np.concatenate([of_window[x] for x in starts]), kind="stable")]
        first = np.flatnonzero(np.append(True, (tokens[1:] < self.size_a) & (tokens[:-1] >= self.size_a)))
        ids, ends = tokens.tobytes(), [*(4 * first).tolist(), 4 * len(tokens)]
        keys = [ids[i:j] for i, j in zip(ends, ends[1:])] if len(tokens) else []
        if len(self.windows) > self.remembered:
            self.windows.clear()
        new = list(set(keys).difference(self.windows))
        if new:
            self.windows.update(zip(new, self._align(new)))
        return list(map(self.windows.__getitem__, keys)), of_window[parts].tolist()

    def _align(self, windows: list[bytes]) -> list[tuple[str, bytes, bytes | None]]:
        """Align the tokens of windows, whose two sides have equal lengths, all at once."""
        tokens = np.frombuffer(b"".join(windows), np.uint32)
        of = np.repeat(np.arange(len(windows)), [len(w) // 4 for w in windows])
        is_a = tokens < self.size_a
        (a, of_a), (b, of_b) = ((tokens[x], of[x]) for x in (is_a, ~is_a))
        ends_a, ends_b = np.cumsum(self.lengths[a]), np.cumsum(self.lengths[b])
        last_a, last_b = np.isin(ends_a, ends_b, assume_unique=True), np.isin(ends_b, ends_a, assume_unique=True)
        # Each token meets the tokens of the other side from the one that ends after its start.
        first = np.searchsorted(ends_b, ends_a - self.lengths[a], "right")
        count = np.searchsorted(ends_b, ends_a, "left") - first + 1
        other = np.repeat(first - np.append(0, np.cumsum(count)[:-1]), count) + np.arange(count.sum())
        links = (np.repeat(a, count).astype(np.int64) * self.size_b + b[other] - self.size_a).astype(self.number).tobytes()
        # Groups are written side by side: the A ids of one, then its B ids. The last id of a window ends a line.
        group_a, group_b = np.cumsum(last_a) - last_a, np.cumsum(last_b) - last_b
        closes = last_b.astype(int) * 2
        closes[np.append(of_b[1:] != of_b[:-1], True)] = 3
        order = np.argsort(np.concatenate([2 * group_a, 2 * group_b + 1]), kind="stable")
        text = np.concatenate([a * 4 + last_a, b * 4 + closes])[order]
        groups = "".join(map(self.written.__getitem__, text.tolist())).split("\n")
        spelt = [b"".join(map(self.spelt.__getitem__, x.tolist())) for x in (a, b)]
        link_ends = np.append(0, np.cumsum(np.bincount(of_a, count))).astype(int) * np.dtype(self.number).itemsize
        text_ends = np.append(0, np.cumsum(np.bincount(of_a, self.lengths[a]))).astype(int)
        return [(g, links[i:j], spelt[0][k:m] if spelt[0][k:m] == spelt[1][k:m] else None)
                for g, i, j, k, m in zip(groups, link_ends.tolist(), link_ends[1:].tolist(), text_ends.tolist(), text_ends[1:].tolist())]


def link_type(size_a: int, size_b: int) -> type:
    """The smaller number type that holds every pair of ids."""
    return np.int32 if size_a * size_b <= 1 << 31 else np.int64


@functools.lru_cache(maxsize=1)
def aligner(path_a: str, path_b: str) -> Aligner:
    """The process's aligner for two tokenizer files."""
    return Aligner(path_a, path_b)


def align(documents: DataFrame, path_a: str, path_b: str, id: str = "doc_id", text: str = "text") -> DataFrame:
    """How the tokens of a byte-level BPE file and of a SentencePiece model meet in every text.

    One row per input row: ``id``, ``n_a`` and ``n_b`` (tokens), ``groups`` (``a1,a2|b1;a3|b2,b3``: the ids
    between bytes where tokens of both end) and ``links`` (a number for each two tokens that overlap: A id *
    size of B + B id). Each text counts with a space before it. Null and empty texts, and texts that a
    tokenizer alters, have zeros, an empty string and no links. Repeated rows and null ids stay as they are.
    """
    wide = aligner(path_a, path_b).number is np.int64
    schema = documents.select(id).withColumns({
        "n_a": F.lit(0).cast("long"), "n_b": F.lit(0).cast("long"), "groups": F.lit(""),
        "links": F.array(F.lit(0).cast("long" if wide else "int"))}).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = aligner(path_a, path_b)
        for batch in pieces(batches, 1, 1 << 20):
            rows = work(batch.column(1).to_pylist())
            links = np.frombuffer(b"".join([r.links for r in rows]), work.number)
            at = np.cumsum([0, *(len(r.links) // links.itemsize for r in rows)])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([r.n_a for r in rows], pa.int64()), pa.array([r.n_b for r in rows], pa.int64()),
                 pa.array([r.groups for r in rows], pa.string()),
                 pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(links))],
                names=[id, "n_a", "n_b", "groups", "links"])

    return documents.select(id, text).mapInArrow(run, schema)


def count_links(aligned: DataFrame, size_b: int) -> DataFrame:
    """``link``, how many ``links`` of all rows are this one (``n``), and whether no other A token has more
    links with its B token (``best``)."""
    counts = settle(aligned.select(F.explode("links").alias("link")).groupBy("link").agg(F.count("*").alias("n")), "links")
    token = F.pmod(F.col("link"), F.lit(size_b)).alias("b")
    highest = counts.groupBy(token).agg(F.max("n").alias("highest"))
    return counts.select("*", token).join(highest, "b").select("link", "n", (F.col("n") == F.col("highest")).alias("best"))


def weigh_links(aligned: DataFrame, counts: DataFrame, common: int = COMMON_PAIRS) -> DataFrame:
    """``aligned``, a written table, with ``n_best`` and ``count_sum`` of each row's links instead of the links.

    ``counts`` is a written table as ``count_links`` returns it. Pairs of ids with more than a ``common``-th
    of all links, so fewer than ``common`` pairs, are sent to every task; the links of rarer ones are joined.
    """
    often = F.col("n") * common > (counts.agg(F.sum("n")).first()[0] or 0)
    head = counts.where(often).toArrow().sort_by("link")
    head = aligned.sparkSession.sparkContext.broadcast([head[c].to_numpy() for c in ("link", "n", "best")])
    rest = [c for c in aligned.columns if c != "links"]
    schema = aligned.select(*rest, F.lit(0).cast("long").alias("n_best"), F.lit(0).cast("long").alias("count_sum"),
                            F.col("links").alias("rare")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner.cache_clear()  # the process may have aligned texts before: its windows aren't needed any more
        keys, n, best = head.value
        for batch in (whole.slice(at, WEIGHED_ROWS) for whole in batches for at in range(0, whole.num_rows, WEIGHED_ROWS)):
            column = batch.column(len(rest))
            links, ends = column.flatten().to_numpy(), np.append(0, np.cumsum(column.value_lengths().to_numpy()))
            place = np.searchsorted(keys, links).clip(max=max(len(keys) - 1, 0))
            known = keys[place] == links if len(keys) else np.zeros(len(links), bool)

            def sums(values: np.ndarray) -> np.ndarray:
                return np.diff(np.append(0, np.cumsum(values, dtype=np.int64))[ends])

            rare = np.append(0, np.cumsum(~known))[ends]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[: len(rest)], pa.array(sums(best[place] & known if len(keys) else known)),
                 pa.array(sums(n[place] * known if len(keys) else known)),
                 pa.ListArray.from_arrays(pa.array(rare, pa.int32()), pa.array(links[~known]))],
                names=[*rest, "n_best", "count_sum", "rare"])

    # The row numbers are written, so they stay the same however often a task runs.
    rows = settle(aligned.select(*rest, "links").mapInArrow(run, schema)
                         .withColumn("_row", F.monotonically_increasing_id()), "weighed")
    others = (rows.select("_row", F.explode("rare").alias("link")).join(counts.where(~often), "link")
                  .groupBy("_row").agg(F.count_if("best").alias("_best"), F.sum("n").alias("_sum")))
    return rows.join(others, "_row", "left").select(
        *rest, (F.col("n_best") + F.coalesce("_best", F.lit(0))).alias("n_best"),
        (F.col("count_sum") + F.coalesce("_sum", F.lit(0))).alias("count_sum"))


def default_pieces() -> str:
    """The SentencePiece vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of both vocabularies meet in each document, and how usual their links are in the corpus."""
    aligned = align(table(spark, folder, "documents"), default_tokenizer(), default_pieces())
    groups = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    aligned = settle(aligned.select(
        F.col("doc_id").cast("long").alias("doc_id"), "n_a", "n_b",
        (F.length("groups") - F.length(F.replace("groups", F.lit(";"))) + (F.col("n_a") > 0).cast("long")).alias("n_groups"),
        F.size("links").cast("long").alias("n_links"), groups.alias("groups_sha256"), "links"), "aligned")
    size_b = aligner(default_tokenizer(), default_pieces()).size_b
    counts = settle(count_links(aligned, size_b), "links")
    return weigh_links(aligned, counts).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
