"""Toxicity by multiple-instance learning: only documents are labelled, yet sentences are scored.

A document is toxic if any of its sentences is, so its score is the noisy-or of its sentences'
scores.  The sentence model learns through that formula.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stackspark.llm.arrow import map_texts
from stackspark.llm.hashing import Spans

GRAM = 5  # bytes in a feature; it may span a word's start, so stems are told from word ends
BUCKETS = 1 << 20
FEATURES = 4000
STEPS = 300
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
LOWER[9:14] = 32
ENDS = np.isin(np.arange(256), list(b".!?\n"))


def grams(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Feature bucket at each byte of the joined texts, the sentence each byte lies in, and the text of each sentence."""
    joined = np.frombuffer(b" " + b"\n ".join(texts) + b"\n" + b" " * GRAM, np.uint8)
    buckets = (Spans(LOWER[joined]).windows(GRAM)[: len(joined) - GRAM] >> np.uint64(44)).astype(np.int64)
    joined = joined[: len(buckets)]
    sentence = np.cumsum(ENDS[joined]) - ENDS[joined]
    ends = np.cumsum([len(t) + 2 for t in texts])  # each text with the mark before it and the line end behind it
    last = np.flatnonzero(ENDS[joined])
    return buckets, sentence, np.searchsorted(ends, last + 1)


@dataclass
class Model:
    weights: np.ndarray  # of each bucket; 0 for most
    bias: float

    def sentence_scores(self, buckets: np.ndarray, sentence: np.ndarray, count: int) -> np.ndarray:
        """Scores of sentences; those without any known feature score 0, so long clean texts stay clean."""
        w = self.weights[buckets]
        seen = np.flatnonzero(w)
        total = np.bincount(sentence[seen], w[seen], count)
        return np.where(np.bincount(sentence[seen], minlength=count) > 0, 1 / (1 + np.exp(-np.clip(total + self.bias, -30, 30))), 0.0)


def noisy_or(scores: np.ndarray, text_of: np.ndarray, count: int) -> np.ndarray:
    return 1 - np.exp(np.bincount(text_of, np.log1p(-np.minimum(scores, 1 - 1e-12)), count))


def fit(texts: list[str], toxic: np.ndarray) -> Model:
    """Learn sentence weights from document labels by gradient descent on the noisy-or likelihood.

    Features are the byte n-grams most typical of toxic documents.  Without documents of both
    kinds every score is 0.
    """
    toxic = np.asarray(toxic, bool)
    if toxic.all() or not toxic.any():
        return Model(np.zeros(BUCKETS, np.float32), -30.0)
    hits = np.zeros((2, BUCKETS))
    for text, label in zip(texts, toxic):
        hits[int(label), np.unique(grams([text.encode()])[0])] += 1
    bad, good = (hits[1] + 0.1) / toxic.sum(), (hits[0] + 0.5) / (~toxic).sum()
    gain = np.where((hits[1] >= 3) & (bad > 3 * good), hits[1] * np.log(bad / good), 0)
    chosen = np.argsort(-gain)[:FEATURES]
    chosen = chosen[gain[chosen] > 0]
    number = np.full(BUCKETS, -1)
    number[chosen] = np.arange(len(chosen))
    feature, place, owner, base = [], [], [], 0
    for i, text in enumerate(texts):  # taken apart again, so that only chosen features are held
        buckets, sentence, _ = grams([text.encode()])
        at = np.flatnonzero(number[buckets] >= 0)
        names, local = np.unique(sentence[at], return_inverse=True)
        feature.append(number[buckets[at]])
        place.append(local + base)
        owner.append(np.full(len(names), i))
        base += len(names)
    feature, place, owner = map(np.concatenate, (feature, place, owner))
    weights, bias = np.zeros(len(chosen)), -3.0
    size, pace = np.full(len(chosen) + 1, 1e-8), 0.3
    for _ in range(STEPS):  # AdaGrad
        p = 1 / (1 + np.exp(-np.clip(np.bincount(place, weights[feature], base) + bias, -30, 30)))
        whole = np.clip(noisy_or(p, owner, len(texts)), 1e-9, 1)
        push = np.where(toxic[owner], p * (1 - whole[owner]) / whole[owner], -p)  # of the log likelihood, for each sentence
        slope = np.append(np.bincount(feature, push[place], len(chosen)) - 0.05 * weights, push.sum())
        size += slope**2
        step = pace * slope / np.sqrt(size)
        weights, bias = weights + step[:-1], min(-1.0, bias + step[-1])
    spread = np.zeros(BUCKETS, np.float32)
    spread[chosen] = weights
    return Model(spread, float(bias))


def labelled_sample(docs: DataFrame, labels: DataFrame, per_class: int) -> DataFrame:
    """Up to ``per_class`` labelled texts of each class, chosen by a hash of their id: the model's size bound."""
    known = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).filter("toxic IN (0, 1)")
    picks = [known.filter(F.col("toxic") == c).distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class) for c in (0, 1)]
    return docs.select("doc_id", "text").filter("text IS NOT NULL").join(F.broadcast(picks[0].union(picks[1])), "doc_id")


def score(docs: DataFrame, text: Column, keep: dict[str, Column], model: Model, flag: float = 0.5) -> DataFrame:
    """The ``keep`` columns, ``score`` (0 to 1) and ``offending``: the (start, end, score) of each sentence that scores ``flag`` or more.

    Starts and ends count bytes of the UTF-8 text.  Null and empty texts score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    spans = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())])

    def start():
        model = shared.value

        def work(texts: pa.Array):
            raw = [t.encode() for t in texts.to_pylist()]
            buckets, sentence, text_of = grams(raw)
            p = model.sentence_scores(buckets, sentence, len(text_of))
            ends = np.flatnonzero(np.diff(sentence, append=len(text_of)))  # the byte that ends each sentence
            starts = np.concatenate([[0], ends[:-1] + 1])
            first = np.cumsum([1, *(len(t) + 2 for t in raw)])[:-1]
            bad = np.flatnonzero(p >= flag)
            low = np.maximum(starts[bad] - first[text_of[bad]], 0)
            high = np.minimum(ends[bad] + 1 - first[text_of[bad]], np.array([len(t) for t in raw])[text_of[bad]])
            offsets = np.searchsorted(text_of[bad], np.arange(len(raw) + 1)).astype(np.int32)
            items = pa.StructArray.from_arrays([pa.array(low.astype(np.int32)), pa.array(high.astype(np.int32)), pa.array(p[bad])], fields=list(spans))
            return None, [pa.array(noisy_or(p, text_of, len(raw))), pa.ListArray.from_arrays(offsets, items)]

        return work

    return map_texts(docs, keep, text, "score double, offending array<struct<start: int, end: int, score: double>>", start)
