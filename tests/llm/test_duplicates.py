"""The similarity join and the removal of repeated strings against brute force."""

from __future__ import annotations

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from stackspark.llm.components import components
from stackspark.llm.jaccard_join import differing_bits, parity_maps, similar
from stackspark.llm.repeated_strings import remove_repeats

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shingles(text: str | None, width: int) -> set:
    words = WORD.findall(re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))
    return {tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


@pytest.mark.parametrize(("width", "percent"), [(3, 90), (5, 80), (1, 50)])
def test_groups_equal_those_of_all_pairs(docs, texts, width, percent):
    sets = {i: shingles(t, width) for i, t in texts.items()}
    group = {i: i for i in sets}
    for _ in sets:
        for i, a in sets.items():
            for j, b in sets.items():
                if a and b and 100 * len(a & b) >= percent * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
        if all(group[group[i]] == group[i] for i in group):
            break
    got = similar(docs, F.col("doc_id"), F.col("text"), width, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {i: (len(sets[i]), group[i]) for i in sets}
    assert len(got) == len(sets)


def test_repeated_rows_are_linked_and_an_empty_table_stays_empty(spark, no_docs):
    rows = spark.createDataFrame([(4, "a b c d"), (4, "a b c d"), (9, "A b  c d"), (None, None)], "doc_id long, text string")
    assert sorted(r.component_id or -1 for r in similar(rows, F.col("doc_id"), F.col("text")).collect()) == [-1, 4, 4, 4]
    assert similar(no_docs, F.col("doc_id"), F.col("text")).count() == 0


def test_folded_bitmaps_never_count_more_than_what_differs():
    rng = np.random.default_rng(1)
    both = rng.integers(0, 2**63, 900).astype(np.uint64)
    for cut in (10, 300, 890):
        sets = [both, both[cut:]]
        maps = parity_maps(np.concatenate(sets), np.repeat([0, 1], [len(x) for x in sets]), np.array([len(x) for x in sets]))
        assert differing_bits(maps[0].as_py(), maps[1].as_py()) <= cut


def test_long_chains_are_one_component(spark):
    chain = [(i, i + 1) for i in range(10, 60)] + [(5, 3), (3, 3)]
    found = {r.id: r.component for r in components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert found == {i: 10 for i in range(10, 61)} | {3: 3, 5: 3}


def test_exactly_the_repeated_strings_are_cut(docs, no_docs, texts):
    seen: set[bytes] = set()
    wanted = {}
    for i in sorted(texts):
        raw = (texts[i] or "").encode()
        gone = np.zeros(len(raw) + 1, bool)
        for at in range(len(raw) - 99):
            if raw[at:at + 100] in seen:
                gone[at:at + 100] = True
            seen.add(raw[at:at + 100])
        runs = int((np.diff(gone.astype(int)) == 1).sum() + gone[0])
        wanted[i] = (bytes(b for b, g in zip(raw, gone) if not g), len(raw), runs)
    got = remove_repeats(docs, F.col("doc_id"), F.col("text"), {"tag": F.col("tag")}).collect()
    assert {r.doc_id: (bytes(r.kept), r.n_bytes, len(r.removed)) for r in got} == wanted
    assert {r.tag for r in got} == {5}
    assert remove_repeats(no_docs, F.col("doc_id"), F.col("text")).count() == 0
