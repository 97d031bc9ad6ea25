"""Small made-up corpora: invented words, with the odd rows that real tables have."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size int, shard int, row int, key int, tag int"


def invented(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choices(["ka", "lo", "mi", "tu", "ne", "é", "漢"], k=rng.randint(1, 5))) for _ in range(words))


@pytest.fixture(scope="session")
def texts() -> dict[int, str | None]:
    """Null, empty, blank and very long texts, exact and near copies, shared passages and periodic text."""
    rng = random.Random(5)
    found: dict[int, str | None] = {0: None, 1: "", 2: " \n\t ", 3: "one", 4: "One", 5: "a" * 700, 6: "ab" * 400, 7: invented(rng, 4000)}
    passage = invented(rng, 40)
    for i in range(8, 60):
        body = invented(rng, rng.randint(5, 120)).split(" ")
        if i % 3 == 0:
            body[2:2] = [passage]
        found[i] = " ".join(body) + ("\n" + body[0]) * (i % 4)
    base = invented(rng, 150).split(" ")
    for i in range(60, 90):
        copy = list(base)
        for _ in range(i % 7):
            copy[rng.randrange(len(copy))] = invented(rng, 1)
        found[i] = " ".join(copy)
    found[90] = found[20]
    return found


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The texts as a table whose other columns have names that operators use themselves."""
    sources = [None, "b", "a", "é", "hot", "hot", "hot"]
    rows = [(i, t, "xx", sources[i % 7], len(t or ""), 1, 2, 3, 4, 5) for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(4)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
