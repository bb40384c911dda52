"""Small corpora for the corpus operators. All texts are made up for the tests."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
VOCABULARY = "Ärger über the The of and Kaffee rain river stone, Stone lamp. night walk ein él señor x1 | --".split()


def random_text(r: random.Random, words: int) -> str:
    return "".join(r.choice(VOCABULARY) + r.choice([" ", " ", " ", "\n", "  ", "\t"]) for _ in range(words))


@pytest.fixture(scope="session")
def texts() -> dict[int, str | None]:
    """Documents with copies, near copies, shared lines, odd white space, nulls and empty texts."""
    r = random.Random(5)
    found: dict[int, str | None] = {i * 3: random_text(r, r.randrange(1, 90)) for i in range(60)}
    long = random_text(r, 3000)
    for i, text in enumerate([None, "", " \n ", "one", long, long, long.replace("river", "lake", 1),
                              found[0], found[3], "A line that many documents share.\n" + found[6],
                              "a LINE that many documents share. \n\nend", "x\n\tA line that many documents share."]):
        found[1000 + i] = text
    return found


@pytest.fixture(scope="session")
def documents(spark, texts):
    rows = [(i, t, "en", None if i % 7 == 0 else f"s{i % 3}", len(t or "")) for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)
