"""Sharding, mixing and quality rules against plain Python on small made-up corpora."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from stackspark.llm import mixing, quality_rules, sharding
from stackspark.llm.text import word_count

WORD = re.compile(r"[^\x20\x09-\x0D]+")
def ids() -> dict:
    return {"doc_id": F.col("doc_id")}



def test_shards_are_contiguous_balanced_and_gapless(docs, no_docs, texts):
    size = F.octet_length("text")
    rows = sharding.balanced_shards(docs, size, [F.col("doc_id")], ids(), 5).orderBy("doc_id").collect()
    assert [r.doc_id for r in rows] == sorted(texts)
    assert [r.size for r in rows] == [len((texts[r.doc_id] or "").encode()) for r in rows]
    assert [r["shard"] for r in rows] == sorted(r["shard"] for r in rows)
    total, at, slots = sum(r.size for r in rows), 0, defaultdict(int)
    for r in rows:
        assert r["shard"] == min(4, (2 * at + r.size) * 5 // (2 * total))
        assert r.slot == slots[r["shard"]]
        at, slots[r["shard"]] = at + r.size, r.slot + 1
    assert sharding.balanced_shards(no_docs, size, [F.col("doc_id")], ids(), 5).count() == 0
    assert {r["shard"] for r in sharding.balanced_shards(docs, F.lit(0), [F.lit(1)], ids(), 5).collect()} == {0}


def targets(sizes: dict, weights: list[int], most: int) -> dict:
    """Share again and again until no source is above its limit."""
    names = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    full: dict = {}
    while True:
        rest = sum(sizes.values()) - sum(full.values())
        open_ = [s for s in names if s not in full]
        share = {s: rest * weight[s] / sum(weight[x] for x in open_) for s in open_}
        over = {s: most * sizes[s] for s in open_ if share[s] > most * sizes[s]}
        if not over:
            return full | share
        full |= over


def test_mix_meets_targets_and_repeats_no_document_too_often(docs, no_docs, texts):
    rows, taken = mixing.mix(docs, F.col("source"), word_count(F.col("text")), ids() | {"source": F.col("source")}, [9, 1, 2], block_tokens=50)
    by_row = {r.row: r for r in rows.collect()}
    assert sorted(r.doc_id for r in by_row.values()) == sorted(texts)
    sizes: dict = defaultdict(int)
    for r in by_row.values():
        assert r.size == len(WORD.findall(texts[r.doc_id] or ""))
        sizes[r.source] += r.size
    wanted, got, used = targets(sizes, [9, 1, 2], 3), Counter(), Counter()
    slots = defaultdict(set)
    for t in taken.collect():
        got[by_row[t.row].source] += t.taken
        used[t.row] += t.taken
        slots[t.slot].add(by_row[t.row].source)
    for r in by_row.values():
        assert abs(r.target - wanted[r.source]) < 1e-6 * r.target + 1e-6
        assert used[r.row] <= 3 * r.size
    assert all(abs(got[s] - wanted[s]) <= 51 for s in sizes)
    assert sorted(slots) == list(range(len(slots))) and all(len(s) == 1 for s in slots.values())
    assert mixing.mix(no_docs, F.col("source"), F.lit(1), ids(), [1])[1].count() == 0


def measured(text: str) -> tuple:
    words = WORD.findall(text)
    windows = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
    covered = {j for i in range(len(words) - 7) if windows[tuple(words[i:i + 8])] > 1 for j in range(i, i + 8)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def test_measures_equal_plain_counts_and_votes_find_junk(spark, no_docs, texts):
    good = {i: t for i, t in texts.items()} | {100 + i: f"{t}. " * (1 + i % 2) for i, t in texts.items() if t and i > 7}
    # Made up for the test: shouted texts and texts full of symbols.
    junk = {1000 + i: " ".join(w.upper() + "!!" for w in (texts[i] or "").split()) for i in range(8, 28)}
    junk |= {2000 + i: " ".join(w + "$$$" for w in (texts[i] or "").split()) for i in range(8, 28)}
    docs = spark.createDataFrame(list((good | junk).items()), "doc_id long, text string")
    rows = {r.doc_id: r for r in quality_rules.judge(docs, F.col("text"), ids()).collect()}
    assert rows.keys() == (good | junk).keys()
    for i, r in rows.items():
        m = measured((good | junk)[i] or "")
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == m
        assert r.base_failed == (m[0] < 20 or 100 * m[4] > 30 * m[0])
        assert not (r.base_failed and r.kept)
        assert r.base_failed or r.kept == (i < 1000)
    assert quality_rules.judge(no_docs, F.col("text"), ids()).count() == 0
