"""Find the phrases of each language whose words keep company far more often than chance, by best-first growth.

A phrase is worth its weakest cut: how much more often its two parts meet than their own counts suggest.  No phrase can
score above ``1000 * words / count`` of its first or last word, so phrases are grown from the rarest words first.
Once enough phrases beat the bound of every word not yet grown from, the rest cannot enter the list and is never counted.

Hashes only decide what need not be counted; counts, scores and the order of the list come from the phrases themselves.
"""

from __future__ import annotations

import hashlib
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stackspark.llm.arrow import pieces
from stackspark.llm.hashing import Spans, mixed
from stackspark.llm.shingles import LOWER
from stackspark.operators.common import materialize

LONGEST = 5
SLOTS_LOG2 = 27  # bits in a set of hashes sent to all tasks: 16 MB at any corpus size; a fuller set prunes less
GROWTH = 16  # how much more frequent the words of the next round may be while a language's list is short
STOP = np.isin(np.arange(256), [*b".,;:!?", *range(10, 14)])
BLANK = STOP | np.isin(np.arange(256), [9, 32])
NUMBER = "decimal(38,0)"


class Words:
    """The words of many texts, A to Z in lower case, with one space between them."""

    def __init__(self, langs: pa.Array, texts: pa.Array):
        raw = texts.cast(pa.binary()).to_pylist()
        joined = LOWER[np.frombuffer(b"\n".join(raw) + b"\n", np.uint8)]
        blank = BLANK[joined]
        edges = np.flatnonzero(np.diff(blank, prepend=True))
        kept = ~blank
        kept[1:] |= ~blank[:-1]
        place = np.cumsum(kept) - 1
        low, high = edges[0::2], edges[1::2]
        self.low, self.high = place[low], place[high]
        self.text = np.where(blank, np.uint8(32), joined)[kept]
        self.piece = np.cumsum(STOP[joined])[low]
        codes = langs.dictionary_encode()
        self.langs = codes.dictionary.to_pylist()
        self.lang = codes.indices.to_numpy()[np.searchsorted(np.cumsum([len(t) + 1 for t in raw]), low, side="right")]
        self.seeds = np.array([int.from_bytes(hashlib.blake2b(x.encode(), digest_size=8).digest(), "little") for x in self.langs], np.uint64)
        self.spans = Spans(self.text)

    def hashes(self, first: np.ndarray, size: int) -> np.ndarray:
        """Hashes of the phrases of ``size`` words from each word in ``first``, different in each language."""
        return mixed(self.spans.raw(self.low[first], self.high[first + size - 1]) + self.seeds[self.lang[first]])

    def together(self) -> np.ndarray:
        """Words that the next one follows in the same piece of text."""
        return np.flatnonzero(self.piece[1:] == self.piece[:-1])

    def phrases(self, first: np.ndarray, size: int) -> pa.Array:
        low, high = self.low[first], self.high[first + size - 1]
        ends = np.cumsum(high - low)
        at = np.arange(ends[-1] if len(ends) else 0) + np.repeat(low - ends + (high - low), high - low)
        offsets = np.concatenate([[0], ends]).astype(np.int32)
        return pa.Array.from_buffers(pa.string(), len(first), [None, pa.py_buffer(offsets), pa.py_buffer(self.text[at])])


def count_short(batches):
    """Counts by hash of the words and pairs of each batch (pairs without their language), and the number of words (without a hash)."""
    for batch in batches:
        for part in pieces(batch, 1):
            words = Words(part.column(0), part.column(1))
            single = words.hashes(np.arange(len(words.low)), 1)
            found = [(None, *np.unique(words.hashes(words.together(), 2), return_counts=True))]
            found += [(lang, *np.unique(single[words.lang == i], return_counts=True)) for i, lang in enumerate(words.langs)]
            for lang, names, times in found:
                names, times = pa.array(names.view(np.int64)), pa.array(times.astype(np.int64))
                if lang is not None:
                    names, times = pa.concat_arrays([names, pa.nulls(1, pa.int64())]), pa.concat_arrays([times, pa.array([sum(times.to_pylist())], pa.int64())])
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(names), pa.string()), names, times], names=["lang", "gram", "times"])


def within(marks: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    slot = hashes >> np.uint64(64 - SLOTS_LOG2)
    return (marks[slot >> np.uint64(6)] >> (slot & np.uint64(63))) & np.uint64(1) > 0


def marks_of(grams: DataFrame) -> np.ndarray:
    """A set of hashes as bits of a fixed number; it may seem to hold a few more."""
    slots = grams.select(F.shiftrightunsigned("gram", 64 - SLOTS_LOG2).alias("slot"))
    bits = slots.select(F.shiftright("slot", 6).alias("at"), F.expr("shiftleft(1L, CAST(slot & 63 AS INT))").alias("bit"))
    found = bits.groupBy("at").agg(F.bit_or("bit").alias("bits")).toPandas()
    marks = np.zeros(1 << (SLOTS_LOG2 - 6), np.uint64)
    marks[found["at"].to_numpy(np.int64)] = found["bits"].to_numpy(np.int64).view(np.uint64)
    return marks


def grow(batches, frequent: np.ndarray, ends: np.ndarray):
    """Counts of the phrases whose pairs are all frequent and whose first or last word is in ``ends``."""
    for batch in batches:
        for part in pieces(batch, 1):
            words = Words(part.column(0), part.column(1))
            end = within(ends, words.hashes(np.arange(len(words.low)), 1))
            pair = words.together()
            linked = np.zeros(len(end), bool)
            linked[pair[within(frequent, words.hashes(pair, 2))]] = True
            first = np.arange(len(end))
            for size in range(1, LONGEST + 1):
                if size > 1:
                    first = first[linked[first + size - 2]]
                chosen = first[end[first] | end[first + size - 1]]
                _, one, times = np.unique(words.hashes(chosen, size), return_index=True, return_counts=True)
                one = chosen[one]
                yield pa.RecordBatch.from_arrays([
                    pa.array(words.langs, pa.string()).take(pa.array(words.lang[one])), words.phrases(one, size),
                    pa.array(np.full(len(one), size, np.int32)), pa.array(times.astype(np.int64))], names=["lang", "phrase", "size", "times"])


def score(phrases: DataFrame, totals: DataFrame) -> DataFrame:
    """(lang, phrase, a, l, r, n, score) of the phrases of two words and more whose parts are all in ``phrases``, without those that only occur inside a longer one."""
    part = lambda low, size: F.array_join(F.slice("words", low, size), " ")
    split = phrases.filter("size > 1").withColumn("words", F.split("phrase", " "))
    longer = split.filter("size > 2").select("lang", "times", F.explode(F.array(part(F.lit(1), F.col("size") - 1), part(F.lit(2), F.col("size") - 1))).alias("phrase"))
    alone = split.join(longer.distinct(), ["lang", "phrase", "times"], "left_anti")
    cuts = alone.withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("size") - 1))).select(
        "lang", "phrase", "size", "times", "cut", part(F.lit(1), F.col("cut")).alias("left"), part(F.col("cut") + 1, F.col("size") - F.col("cut")).alias("right"))
    left, right = (phrases.select("lang", F.col("phrase").alias(side), F.col("times").alias(name)) for side, name in (("left", "l"), ("right", "r")))
    value = F.expr(f"CAST((1000 * CAST(times AS {NUMBER}) * CAST(n AS decimal(20,0))) div (CAST(l AS decimal(19,0)) * CAST(r AS decimal(19,0))) AS long)")
    valued = cuts.join(left, ["lang", "left"]).join(right, ["lang", "right"]).join(totals.select("lang", "n"), "lang").withColumn("score", value)
    return (
        valued.groupBy("lang", "phrase", "size", F.col("times").alias("a"), "n").agg(F.min(F.struct("score", "cut", "l", "r")).alias("least"), F.count("*").alias("cuts"))
        .filter("cuts = size - 1").select("lang", "phrase", "a", "least.l", "least.r", "n", "least.score"))


def best_phrases(docs: DataFrame, lang: Column, text: Column, keep: int = 2000, least: int = 100) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): the ``keep`` best phrases of two to five words of each language that occur ``least`` times or more.

    ``n`` is the language's number of words, ``a`` the phrase's count, ``l`` and ``r`` those of its parts at the weakest cut.  Phrases don't cross
    ``.,;:!?`` or line ends.  Equal scores rank by count, then by the phrase's bytes.  A null language is ``und``, a null text is empty,
    repeated rows count each time, and an empty table has no phrases.
    """
    spark = docs.sparkSession
    rows = docs.select(F.coalesce(lang, F.lit("und")).alias("lang"), F.coalesce(text, F.lit("")).alias("text"))
    grams = materialize(
        rows.mapInArrow(count_short, "lang string, gram long, times long").repartition("gram")  # most pairs are rare: adding up before the shuffle only takes memory
        .groupBy("lang", "gram").agg(F.sum("times").alias("times")).filter(f"gram IS NULL OR times >= {least}"))
    words = grams.filter("lang IS NOT NULL AND gram IS NOT NULL")
    most = words.groupBy("lang").agg(F.max("times").alias("most"))
    open_ = materialize(grams.filter("gram IS NULL").select("lang", F.col("times").alias("n")).join(most, "lang").withColumn("limit", F.lit(least * GROWTH).cast("long")))
    frequent = spark.sparkContext.broadcast(marks_of(grams.filter("gram IS NOT NULL")))
    done = [spark.createDataFrame([], "lang string, rank long, phrase string, a long, l long, r long, n long, score long")]
    while open_.take(1):
        ends = spark.sparkContext.broadcast(marks_of(words.join(open_, "lang").filter("times <= limit").select("gram")))
        phrases = materialize(
            rows.mapInArrow(lambda batches, ends=ends: grow(batches, frequent.value, ends.value), "lang string, phrase string, size int, times long")
            .groupBy("lang", "phrase", "size").agg(F.sum("times").alias("times")).filter(f"times >= {least}"))
        ends.destroy()
        order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
        ranked = materialize(score(phrases, open_).withColumn("rank", F.row_number().over(order)).filter(f"rank <= {keep}").withColumn("rank", F.col("rank").cast("long")))
        last = ranked.filter(f"rank = {keep}").select("lang", F.col("score").alias("last"))
        # A word above `needed` can't be part of a phrase that reaches the last score.
        needed = F.coalesce(F.expr("CAST((1000 * CAST(n AS decimal(20,0))) div last AS long)"), F.col("limit") * GROWTH)
        state = materialize(open_.join(last, "lang", "left").withColumn("needed", F.least(needed, "most")))
        done.append(ranked.join(state.filter("needed <= limit").select("lang"), "lang", "left_semi").select(done[0].columns))
        open_ = state.filter("needed > limit").select("lang", "n", "most", F.col("needed").alias("limit"))
    frequent.destroy()
    return reduce(DataFrame.union, done)
