"""Packed sequences against packing item by item, and their limits. All texts are made up for the tests."""

from __future__ import annotations

import collections
import random
import zlib

import numpy as np
import pytest

from tallyhouse.llm import packing
from tallyhouse.llm.wavelet import default_tokenizer, encoder


def one_by_one(lengths: list[int], limits: packing.Limits) -> int:
    """Sequences that best fit needs if each item chooses among all sequences, longest items first."""
    full, weights = limits.room(), np.array(limits.weights)
    rooms: list[np.ndarray] = []
    for length in sorted(lengths, reverse=True):
        needs = np.array([length, 1, length**2])
        fits = [i for i, room in enumerate(rooms) if (room >= needs).all()]
        if fits:
            at = min(fits, key=lambda i: (((rooms[i] - needs) / full) ** 2) @ weights)
            rooms[at] = rooms[at] - needs
        else:
            rooms.append(full - needs)
    return len(rooms)


LIMITS = [packing.Limits(64), packing.Limits(64, 3, 1800, (1.0, 0.5, 0.5)), packing.Limits(50, 2), packing.Limits(40, None, 900)]


@pytest.mark.parametrize("limits", LIMITS)
@pytest.mark.parametrize("by_product", [False, True])
def test_plans_keep_every_limit(limits, by_product):
    r = random.Random(7)
    for trial in range(40):
        lengths = [min(limits.longest(), int(r.paretovariate(0.7))) for _ in range(r.randrange(1, 400))]
        counts = collections.Counter(lengths)
        plan = packing.plan(counts, limits, by_product)
        held = collections.defaultdict(list)
        for length, n in counts.items():
            for sequence, offset in zip(*plan.place(np.full(n, length), np.arange(n))):
                held[int(sequence)].append((int(offset), length))
        assert sorted(held) == list(range(plan.sequences))
        tokens, documents, attention = limits.room()
        for items in held.values():
            items.sort()
            assert [o for o, _ in items] == [sum(x for _, x in items[:i]) for i in range(len(items))]
            assert sum(x for _, x in items) <= tokens and len(items) <= documents and sum(x * x for _, x in items) <= attention
        if not by_product:
            assert plan.sequences == one_by_one(lengths, limits)


def test_documents_are_packed_whole(spark, documents, texts):
    """Long texts in several pieces, rows with null and repeated ids, and columns with the names of results."""
    limits = packing.Limits(256)
    extra = spark.createDataFrame([(None, texts[1004]), (3, "twice"), (3, "twice")], "doc_id long, text string")
    table = documents.select("doc_id", "text").unionByName(extra)
    pieces = packing.token_pieces(table, default_tokenizer(), limits.longest()).selectExpr("*", "'x' AS offset", "1 AS item")
    rows = packing.pack(pieces, limits=limits).collect()
    expected = []
    for i, text in [*texts.items(), (None, texts[1004]), (3, "twice"), (3, "twice")]:
        ids = np.append(encoder(default_tokenizer())([text])[0], 2).astype("<u4")
        cut = len(ids) % 256 or 256
        at = [0, *range(cut, len(ids) + 1, 256)]
        expected += [(i, k, a, b - a, zlib.crc32(ids[a:b])) for k, (a, b) in enumerate(zip(at, at[1:]))]
    assert sorted([(r["doc_id"], r["piece"], r["start"], r["length"], r["ids_crc32"]) for r in rows], key=repr) == sorted(expected, key=repr)
    held = collections.defaultdict(list)
    for r in rows:
        held[r["sequence_id"]].append((r["offset"], r["length"]))
    for items in held.values():
        items.sort()
        assert items[0][0] == 0 and all(a + n == b for (a, n), (b, _) in zip(items, items[1:])) and sum(items[-1]) <= 256
    assert len(held) <= 1.01 * sum(x[3] for x in expected) / 256 + 1


def test_long_texts_are_encoded_in_parts(monkeypatch, texts):
    from tallyhouse.llm import wavelet

    whole = encoder(default_tokenizer())(list(texts.values()))
    monkeypatch.setattr(wavelet, "AT_ONCE", 50)
    parts = encoder(default_tokenizer())(list(texts.values()))
    assert all((a == b).all() for a, b in zip(whole, parts))


def test_empty_table_packs_to_nothing(nothing):
    assert not packing.pack(packing.token_pieces(nothing, default_tokenizer(), 1024)).count()
