"""The best phrases against a count of every phrase."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from stackspark.llm.collocations import best_phrases


def all_phrases(docs: list[tuple[str | None, str | None]], keep: int, least: int) -> list[tuple]:
    counts, words = defaultdict(Counter), Counter()
    for lang, text in docs:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")):
            found = re.findall(r"[^\x20\x09]+", piece)
            words[lang] += len(found)
            counts[lang].update(tuple(found[i:i + k]) for k in range(1, 6) for i in range(len(found) - k + 1))
    out = []
    for lang, times in counts.items():
        common = {p: a for p, a in times.items() if len(p) > 1 and a >= least}
        inside = {q[i:i + k] for q, b in common.items() for k in range(2, len(q)) for i in range(len(q) - k + 1) if b >= times[q[i:i + k]]}
        rows = []
        for p in common.keys() - inside:
            score, cut = min((1000 * times[p] * words[lang] // (times[p[:k]] * times[p[k:]]), k) for k in range(1, len(p)))
            rows.append((-score, -times[p], " ".join(p).encode(), times[p[:cut]], times[p[cut:]]))
        out += [(lang, i, p.decode(), -a, left, right, words[lang], -s) for i, (s, a, p, left, right) in enumerate(sorted(rows)[:keep], 1)]
    return sorted(out)


def made_up(seed: int) -> list[tuple[str | None, str | None]]:
    """Invented texts in which some words keep company; nulls, blanks, repeated rows and one very long text."""
    rng = random.Random(seed)
    vocabulary = ["ka", "Lo", "mi", "tu", "É", "漢字", "x-y", "zu", "ne", "to", "ri", "sa"]
    fixed = ["red green blue", "one\ttwo  three four five six", "Lo and behold", "in a, b; c"]

    def text(size: int) -> str:
        return "".join(rng.choice(fixed) if rng.random() < 0.2 else rng.choice(vocabulary[: rng.randint(1, 12)]) for _ in [0]) + "".join(
            rng.choice([" ", " ", "  ", "\t", ". ", "\n", ","]) + (rng.choice(fixed) if rng.random() < 0.1 else rng.choice(vocabulary)) for _ in range(size))

    docs = [(rng.choice(["en", "en", "de", None, "und"]), text(rng.randint(0, 60))) for _ in range(150)]
    return [*docs, *docs[:20], ("en", None), (None, ""), ("only blank", " \n\t ,,"), ("one", "word"), ("de", text(40_000))]


@pytest.mark.parametrize("keep, least", [(5, 3), (60, 10), (2000, 2)])
def test_equals_a_count_of_all_phrases(spark, keep, least):
    docs = made_up(keep)
    table = spark.createDataFrame([(*d, 1, 2) for d in docs], "lang string, text string, n int, rank int").repartition(3)
    got = best_phrases(table, F.col("lang"), F.col("text"), keep, least)
    assert sorted(map(tuple, got.collect())) == all_phrases(docs, keep, least)


def test_products_beyond_64_bits(spark):
    from stackspark.llm.collocations import score

    a, n = 3 * 10**9, 9 * 10**12
    phrases = spark.createDataFrame([("en", "p q", 2, a), ("en", "p", 1, a + 1), ("en", "q", 1, a + 2)], "lang string, phrase string, size int, times long")
    row = score(phrases, spark.createDataFrame([("en", n)], "lang string, n long")).first()
    assert row["score"] == 1000 * a * n // ((a + 1) * (a + 2))


def test_no_documents(spark, no_docs):
    assert best_phrases(no_docs, F.col("lang"), F.col("text")).collect() == []
