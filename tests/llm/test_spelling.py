"""Spelling variants against a plain comparison of all words. All words are made up for the tests."""

from __future__ import annotations

import collections
import random
import re

import pytest

from tallyhouse.llm import spelling
from tallyhouse.session import settle


def one_edit(u: str, v: str) -> bool:
    if len(u) > len(v):
        u, v = v, u
    if u == v or len(v) - len(u) > 1:
        return False
    i = next((i for i, (x, y) in enumerate(zip(u, v)) if x != y), len(u))
    return u[i + (len(u) == len(v)):] == v[i + 1:]


def plainly(counts: dict[str, int]) -> dict[str, tuple]:
    words = {w: n for w, n in counts.items() if len(w) >= 7 and n >= 2}
    near = {w: [v for v in words if one_edit(w, v)] for w in words}
    best = {w: min(near[w], key=lambda v: (-words[v], v)) for w in words if near[w]}
    form = {w: v for w, v in best.items() if words[v] >= 10 * words[w]}

    def root(w: str) -> str:
        return root(form[w]) if w in form else w

    return {w: (form.get(w), root(w), n, len(near[w]), words.get(form.get(w))) for w, n in words.items()}


@pytest.fixture(scope="module")
def counts() -> dict[str, int]:
    """Words in clouds of variants; frequencies a factor of ten apart, so that forms have forms."""
    r = random.Random(11)
    found: dict[str, int] = {"aaaaaaa": 1000, "aaaaaaaa": 100, "aaaaaaaaa": 10, "aaaaaaaaaa": 10, "short": 9, "rarewords": 1}
    for _ in range(25):
        word = "".join(r.choices("abß", k=r.randrange(7, 14)))
        for power in range(5, 0, -1):
            found[word] = 2 * 10**power + r.randrange(3)
            for _ in range(12):
                at = r.randrange(len(word))
                found[word[:at] + r.choice(["", "é", "ab", "b"]) + word[at + r.randrange(2):]] = r.choice([2, 2, 3, 20, 40])
            word = word[: (at := r.randrange(len(word)))] + r.choice(["y", "xy"]) + word[at + 1:]
    return found


@pytest.mark.parametrize("block", [256, 3])
def test_variants_match_all_pairs_of_words(spark, counts, monkeypatch, block):
    """Small blocks deal the words that share a part out over many tiles."""
    monkeypatch.setattr(spelling, "BLOCK", block)
    table = spark.createDataFrame([*counts.items(), (None, 7)], "word string, n long").repartition(4)
    rows = spelling.group_variants(table).collect()
    assert {r["word"]: tuple(r)[1:] for r in rows} == plainly(counts) and len(rows) == len(plainly(counts))
    assert max(len({r["form"], r["root"], r["word"]}) for r in rows) == 3


def test_words_are_counted_over_whole_texts(spark, documents, texts):
    expected = collections.Counter()
    for text in texts.values():
        expected.update(re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall("[A-Za-zÀ-ÿ]+", text or ""))
    assert dict(spelling.count_words(documents).collect()) == expected
    marked = spelling.count_words(documents, change=lambda name, word: f"{word}{name % 2}")
    assert sum(r["n"] for r in marked.collect()) == sum(expected.values())


def test_very_long_words_and_empty_tables(spark, nothing):
    long = "ab" * 200_000
    table = settle(spark.createDataFrame([(long, 2), (long[:-1], 30), ("another", 2)], "word string, n long"), "t")
    rows = {len(r["word"]): r for r in spelling.group_variants(table).collect()}
    assert rows[400_000]["form"] == long[:-1] and rows[399_999]["form"] is None and rows[7]["n_near"] == 0
    assert not spelling.group_variants(spelling.count_words(nothing)).count()
