"""Every stage on small rows, repeated and empty ones included."""

from __future__ import annotations

import corpus_pipeline
from stackspark.operators.common import materialize


def test_stages_pass_on_the_columns_of_documents(docs, no_docs):
    for table in (docs.union(docs.filter("doc_id IN (0, 30, 31)")), no_docs):
        table = table.select("doc_id", "text", "lang", "source", "n_chars")
        rows, names = table, table.columns
        for _, stage in corpus_pipeline.STAGES:
            before, rows = rows, materialize(stage(rows.sparkSession, rows, ""))
            if stage is not corpus_pipeline.encode:
                assert rows.columns == names
                assert rows.join(before, "doc_id", "left_anti").count() == 0
        assert rows.count() == before.count()
        assert (rows.count() > 0) == (table is not no_docs and table.count() > 0)


def test_cut_texts_keep_their_characters(spark):
    """A made-up passage starts with the second byte of one character and ends with the first of another; replacement characters in the texts are their own."""
    shared = "".join(chr(0x4E00 + 37 * i) for i in range(60))
    texts = {1: "é" + shared + "é", 2: "a word \ufffd and more", 3: "\u00a9" + shared + "\u00ff \ufffd", 4: None}
    table = spark.createDataFrame([(i, t, "xx", "a", len(t or "")) for i, t in texts.items()], "doc_id long, text string, lang string, source string, n_chars long")
    got = {r["doc_id"]: r["text"] for r in corpus_pipeline.cut_repeated_strings(spark, table, "").collect()}
    assert got == texts | {3: "\u00a9\u00ff \ufffd", 4: ""}


def test_mix_does_not_depend_on_partitions(docs):
    table = docs.select("doc_id", "text", "lang", "source", "n_chars")
    mixes = [[tuple(r) for r in corpus_pipeline.mix_sources(docs.sparkSession, table.repartition(n), "").collect()] for n in (2, 5)]
    assert mixes[0] == mixes[1] and mixes[0]
