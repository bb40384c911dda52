"""Aligned token ids against a token-by-token comparison. All texts are made up for the tests."""

from __future__ import annotations

import collections
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from tallyhouse.llm import alignment, wavelet
from tallyhouse.llm.wavelet import default_tokenizer
from tallyhouse.session import settle


@pytest.fixture(scope="module")
def aligner():
    found = alignment.aligner(default_tokenizer(), alignment.default_pieces())
    found.library = Tokenizer.from_file(default_tokenizer())
    found.library.encode_special_tokens = True
    return found


def plainly(aligner, text: str | None) -> tuple[int, int, str, list[int]]:
    """Tokens, groups and links of one text, from every pair of its tokens."""
    if not text:
        return 0, 0, "", []
    sides = []
    for ids, size in ((aligner.library.encode(f" {text}", add_special_tokens=False).ids, 0),
                      (aligner.encode_b.model.encode(text), aligner.size_a)):
        at, tokens = 0, []
        for i in ids:
            tokens.append((i, at, at := at + len(aligner.spelt[i + size])))
        if b"".join(aligner.spelt[i + size] for i in ids) != f" {text}".encode():
            return 0, 0, "", []
        sides.append(tokens)
    a, b = sides
    links = sorted(i * aligner.size_b + j for i, low, high in a for j, start, end in b if max(low, start) < min(high, end))
    groups, before = [], 0
    for cut in sorted({x[2] for x in a} & {x[2] for x in b}):
        groups.append("|".join(",".join(str(i) for i, _, end in side if before < end <= cut) for side in sides))
        before = cut
    return len(a), len(b), ";".join(groups), links


@pytest.fixture(scope="module")
def odd_texts() -> list[str | None]:
    r = random.Random(3)
    pool = [*"abXYZ019.,!'- \n\t\xa0▁　", "  ", " ", " ", " ", "é", "ß", "中文", "🙂", "<|endoftext|>", "<s>", "<0x41>", "'s",
            "re", "ing", "the", " unbelievable", "\x00", "﻿", "ａ",
            "ǅ", "ª", "²", "\u0301", "\u200b", "\x1c", "\x85", "\u2009", "ा", "𝒳", "\ua7f6"]
    return [None, "", "the same", "the same", *("".join(r.choices(pool, k=r.randrange(14))) for _ in range(3000))]


@pytest.mark.parametrize("at_once", [1 << 20, 3])
def test_alignment_matches_every_pair_of_tokens(aligner, odd_texts, monkeypatch, at_once):
    monkeypatch.setattr(wavelet, "AT_ONCE", at_once)
    for text, found in zip(odd_texts, aligner(odd_texts)):
        links = sorted(np.frombuffer(found.links, aligner.number).tolist())
        assert (found.n_a, found.n_b, found.groups, links) == plainly(aligner, text), repr(text)


@pytest.mark.parametrize("common", [1 << 19, 200])
def test_links_are_weighed_over_all_rows(spark, aligner, odd_texts, common):
    """Whether few or all pairs of ids are common enough to be sent to every task; ids repeat and are null."""
    texts = odd_texts[:600]
    rows = [(None if i % 50 == 0 else i // 2, t, "clash") for i, t in enumerate(texts)]
    table = spark.createDataFrame(rows, "doc_id long, text string, links string").repartition(3)
    aligned = settle(alignment.align(table, default_tokenizer(), alignment.default_pieces()), "t")
    counts = settle(alignment.count_links(aligned, aligner.size_b), "t")
    found = alignment.weigh_links(aligned, counts, common).collect()
    links = [plainly(aligner, t)[3] for t in texts]
    n = collections.Counter(x for some in links for x in some)
    highest = collections.Counter()
    for link, k in n.items():
        highest[link % aligner.size_b] = max(highest[link % aligner.size_b], k)
    expected = [(rows[i][0], sum(n[x] == highest[x % aligner.size_b] for x in some), sum(n[x] for x in some))
                for i, some in enumerate(links)]
    assert sorted([(r["doc_id"], r["n_best"], r["count_sum"]) for r in found], key=repr) == sorted(expected, key=repr)


def test_empty_table_aligns_to_nothing(spark, nothing, aligner):
    aligned = settle(alignment.align(nothing, default_tokenizer(), alignment.default_pieces()), "t")
    counts = settle(alignment.count_links(aligned, aligner.size_b), "t")
    assert not alignment.weigh_links(aligned, counts).count()
