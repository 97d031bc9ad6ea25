"""Encoding, fingerprints, toxicity, language models and licence notices."""

from __future__ import annotations

import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from stackspark.llm import bpe, fingerprints, language_model, licenses, toxicity

def ids() -> dict:
    return {"doc_id": F.col("doc_id")}



@pytest.fixture(scope="module")
def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_encoding_equals_the_tokenizers_library_and_decodes_back(docs, texts, tokenizer_file):
    vocabulary, library = bpe.Vocabulary(tokenizer_file), Tokenizer.from_file(tokenizer_file)
    for r in bpe.decode(bpe.encode(docs, F.col("text"), ids(), vocabulary), vocabulary).collect():
        text = texts[r.doc_id] or ""
        assert list(r.ids) == library.encode(text, add_special_tokens=False).ids
        assert r.decoded == text
    pool = ["a", "aa", "The", " ", "  ", "\n", "'ll", "22", "é", "漢", "😀", "\xa0", "<|endoftext|>", "!!", "-----", "\x00", "ing", "​"]
    rng = random.Random(2)
    mixes = ["".join(rng.choices(pool, k=12)) for _ in range(500)]
    found = [np.frombuffer(ids, np.int32).tolist() for ids in bpe.Encoder(vocabulary).encode(mixes)]
    assert found == [e.ids for e in library.encode_batch(mixes, add_special_tokens=False)]


def test_latin_texts_split_into_the_same_words():
    rng = random.Random(5)
    common = " '\n\tstrevldm1_é\xa0\x85\x1c"
    for _ in range(20000):
        text = "".join(chr(rng.randrange(256)) if rng.random() < 0.4 else rng.choice(common) for _ in range(rng.randrange(12)))
        assert bpe.split_words(text) == bpe.WORD.findall(text)


def test_fingerprints_follow_edits(spark, texts):
    long = texts[7]
    edited = long[:8000] + "inserted here " + long[8000:]
    rows = [(0, long, long), (1, long, edited), (2, long, texts[70]), (3, None, ""), (4, "ab", "ab"), (5, "ab", "ac"), (6, "", "x")]
    frame = spark.createDataFrame(rows, "doc_id long, a string, b string")
    got = {r.doc_id: r for r in fingerprints.add_fingerprints(frame, {"fa": "a", "fb": "b"}, {"near": ("fa", "fb")}).collect()}
    assert [got[i].near for i in (0, 3, 4, 5, 6)] == [1, 1, 1, 0, 0]
    assert 0.4 < got[1].near < 1 and got[2].near < 0.05
    assert got[0].fa == got[0].fb == got[1].fa


def test_anchors_depend_on_their_window_alone():
    rng = random.Random(3)
    text = "".join(rng.choices("abcdefgh é漢", k=3000))
    alone, beside, _ = (fingerprints.fingerprint_all(t)[0] for t in ([text], [text, "tail"], [text[5:]]))
    assert alone == beside
    assert fingerprints.likeness(alone, fingerprints.fingerprint_all([text[5:]])[0]) > 0.98


def test_short_texts_are_told_apart_and_follow_edits():
    rng = random.Random(8)
    for size in [*range(1, 130), *range(32, 55)]:
        text, other = ("".join(rng.choices("abcdefghijklmnop é漢", k=size)) for _ in range(2))
        one, two, none = fingerprints.fingerprint_all([text, other, ""])
        assert one and not none and fingerprints.likeness(one, none) == 0
        if size > 5:
            assert fingerprints.likeness(one, two) < 0.5
        if size >= 32:
            longer = fingerprints.fingerprint_all([text + "xy"])[0]
            assert fingerprints.likeness(one, longer) > 0.5


def test_toxic_documents_and_their_sentences_are_found(spark, no_docs):
    rng = random.Random(4)
    words = ["mela", "toru", "kipo", "sane", "liru", "vado", "nemi", "pola"]
    line = lambda: " ".join(rng.choices(words, k=9)) + "."
    insult = " you grumbak."  # a made-up insult
    clean, toxic = ([" ".join(line() for _ in range(6)) + (insult if bad else "") for _ in range(60)] for bad in (0, 1))
    model = toxicity.fit(clean[:40] + toxic[:40], [0] * 40 + [1] * 40)
    rows = [(i, t) for i, t in enumerate([*clean[40:], *toxic[40:], None, "", " ".join(line() for _ in range(3000))])]
    got = {r.doc_id: r for r in toxicity.score(spark.createDataFrame(rows, "doc_id long, text string"), F.col("text"), ids(), model).collect()}
    assert all(got[i].score < 0.3 for i in [*range(20), 40, 41, 42])
    for i in range(20, 40):
        assert got[i].score > 0.7
        assert any("grumbak" in rows[i][1].encode()[s.start:s.end].decode() for s in got[i].offending)
    assert not toxicity.fit(["a"], [0]).weights.any()
    assert toxicity.score(no_docs, F.col("text"), ids(), model).count() == 0


def test_language_models_prefer_texts_like_the_target(spark):
    rng = random.Random(6)
    kinds = [["mela", "toru", "kipo", "sane"], ["liru", "vado", "nemi", "pola"]]
    rows = [(i, " ".join(rng.choices(kinds[i % 2], k=50)), i % 2 == 0 and i < 100) for i in range(200)] + [(200, None, False), (201, " ", True)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, good boolean")
    got = {r.doc_id: r for r in language_model.score(docs, F.col("text"), F.col("good"), ids()).collect()}
    assert got[200].score is None and got[201].score is None and got[200].n_words == 0
    assert max(got[i].score for i in range(0, 200, 2)) < min(got[i].score for i in range(1, 200, 2))


def test_each_word_and_pair_has_its_own_count(spark, no_docs, monkeypatch):
    monkeypatch.setattr(language_model, "BLOCK_BYTES", 1 << 20)
    rng = random.Random(7)
    texts = [" ".join(f"w{rng.randrange(400_000)}" for _ in range(20_000)) for _ in range(30)] + ["a b a b c", "b a b", "c"]
    good = [i % 3 == 0 for i in range(len(texts))]
    words = [t.split() for t in texts]
    singles, pairs = ([Counter(), Counter()] for _ in range(2))
    for w, g in zip(words, good):
        for model in (0, 1) if g else (1,):
            singles[model].update(w)
            pairs[model].update(zip(w, w[1:]))
    totals = [sum(c.values()) for c in singles]

    def loss(i: int, model: int) -> float:
        w, unit, counted = words[i], (1, totals[0] / totals[1])[model], model or good[i]
        own, own_pairs = (Counter(w), Counter(zip(w, w[1:]))) if counted else (Counter(), Counter())
        out = 0.0
        for n, x in enumerate(w):
            chance = ((singles[model][x] - own[x]) * unit + 1) / ((totals[model] - len(w) * bool(counted)) * unit + len(singles[1]))
            if n:
                before = (singles[model][w[n - 1]] - own[w[n - 1]]) * unit
                both = (pairs[model][w[n - 1], x] - own_pairs[w[n - 1], x]) * unit
                chance = (both + language_model.PRIOR * chance) / (before + language_model.PRIOR)
            out -= np.log(chance)
        return out / len(w)

    docs = spark.createDataFrame(list(zip(range(len(texts)), texts, good)), "doc_id long, text string, good boolean")
    got = {r.doc_id: r for r in language_model.score(docs, F.col("text"), F.col("good"), ids()).collect()}
    assert len(got) == len(texts)
    for i in (0, 1, 30, 31, 32):
        assert (got[i].target_loss, got[i].background_loss) == pytest.approx((loss(i, 0), loss(i, 1)))
    assert language_model.score(no_docs, F.col("text"), F.lit(True), ids()).count() == 0


def test_licence_notices_are_placed_and_told_apart(spark):
    texts = [
        "Some words.\nReleased under the MIT License.\nMore words.", "Ask for a driving license at the office.", None, "",
        "Start. Licensed under the Apache license, Version 2.0. End.", "This work is licensed under the GNU General Public License, version 2.",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r for r in licenses.scan(docs, F.col("text"), ids(), licenses.NOTICES).collect()}
    assert {i: r.license for i, r in got.items()} == {0: "MIT", 4: "Apache-2.0", 5: "GPL-2.0"}
    assert texts[0][got[0].start:got[0].end] == "Released under the MIT License."
    assert (got[0].n_different, got[4].n_different) == (0, 1)


def test_titles_headers_and_full_texts_of_licences_are_found_across_lines():
    apache = "\n".join(f"# {line.strip()}" for line in licenses.WORDINGS["Apache-2.0"][3].splitlines())
    full = licenses.full_text("MIT")[0].replace("<year> <copyright holders>", "2020 Someone")
    clause = "Redistributions of source code must retain the above copyright notice, this list of\n * conditions and the following disclaimer."
    texts = [
        f"é import os\n{apache}\nimport sys", "# MIT License", "// This Source Code Form is subject to the terms of the Mozilla Public\n// License, v. 2.0.",
        f"Words before.\n{full}\nWords after.", f" * {clause}", licenses.full_text("GPL-2.0")[0], licenses.full_text("CC-BY-4.0")[0],
        "Released under the Foo License.", "In order to use the work, any person who wants a copy of the book has to ask the author for it in writing.",
    ]
    found: dict[int, list] = {}
    for i, name, start, end, *_ in licenses.Scanner(licenses.NOTICES).scan(texts):
        found.setdefault(i, []).append((name, texts[i][start:end]))
    assert {i: {name for name, _ in hits} for i, hits in found.items() if i != 4} == {
        0: {"Apache-2.0"}, 1: {"MIT"}, 2: {"MPL-2.0"}, 3: {"MIT"}, 5: {"GPL-2.0"}, 6: {"CC-BY-4.0"}}
    assert found[0][0][1].startswith("Licensed under") and found[0][0][1].endswith("under the License.")
    assert found[3][-1][1].endswith("DEALINGS IN THE SOFTWARE.")
    assert found[4][0][0].startswith("BSD") and found[4][0][1] == clause


def test_a_thousand_notices_in_one_text_are_all_found():
    """A made-up list of packages, each with a notice that differs from the last."""
    names = {"MIT": "MIT License", "Apache-2.0": "Licensed under the Apache License, Version 2.0.", "GPL-2.0": "This work is licensed under the GNU General Public License version 2."}
    order = [list(names)[i * i % 3] for i in range(1000)]
    text = "\n".join(f"package{i} {names[name]}" for i, name in enumerate(order))
    found = list(licenses.Scanner(licenses.NOTICES).scan([text]))
    assert [f[1] for f in found] == order
