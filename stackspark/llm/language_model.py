"""Score documents by cross-entropy difference between a target and a background language model.

Both are bigram models over one vocabulary, that of the corpus.  Words and pairs are counted by their 64-bit
hashes in a table that grows with the corpus.  The background counts are scaled to the target's total, so smoothing
weighs alike in the two, and the difference of their losses reflects the texts, not the corpus sizes.

Texts are held in blocks of bounded size.  Each block counts its words and pairs, is told how often the corpus has
them, and then scores its texts, so that a common word is exchanged once for each block and not once for each text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stackspark.llm.arrow import pieces
from stackspark.llm.hashing import mixed
from stackspark.llm.shingles import word_hashes
from stackspark.operators.common import materialize

BLOCK_BYTES = 4 << 20
RANGES = 1024  # of hashes, at least; each is added up by itself
PRIOR = 5.0  # words of the shorter model that each context is smoothed with
PAIR = np.uint64(1)  # the lowest bit tells pairs from words


def grams(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash of each word and of each word with the one before it (for a text's first word: its own again), and the bounds of the texts."""
    words, _, firsts = word_hashes([t.encode() for t in texts])
    words &= ~PAIR
    pairs = words.copy()
    pairs[1:] = mixed(words[1:] + mixed(words[:-1])) | PAIR
    first = firsts[:-1][np.diff(firsts) > 0]
    pairs[first] = words[first]
    return words, pairs, firsts


def distinct(words: np.ndarray, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words and pairs as one sorted set, and the place in it of each word and of each pair."""
    names, which = np.unique(np.concatenate([words, pairs]), return_inverse=True)
    return names, which[: len(words)], which[len(words):]


def pack(values: np.ndarray) -> bytes:
    """64-bit numbers, all lowest bytes first, then the next: small numbers leave runs of zeros that compress well."""
    return np.ascontiguousarray(values.astype("<u8").view(np.uint8).reshape(-1, 8).T).tobytes()


def unpack(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view("<u8").ravel()


def in_blocks(batches):
    """One row for each block: the compressed rows of texts that follow each other in a task, of BLOCK_BYTES together or a single longer one."""
    number, held, size = TaskContext.get().partitionId() << 32, [], 0

    def packed():
        out = pa.BufferOutputStream()
        with pa.ipc.new_stream(out, held[0].schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
            for x in held:
                stream.write_batch(x)
        return pa.RecordBatch.from_arrays([pa.array([number], pa.int64()), pa.array([out.getvalue().to_pybytes()], pa.binary())], names=["block", "rows"])

    for batch in batches:
        for piece in pieces(batch, 0):
            more = sum(len(t.as_buffer()) for t in piece.column(0))
            if held and size + more > BLOCK_BYTES:
                yield packed()
                number, held, size = number + 1, [], 0
            held.append(piece)
            size += more
    if held:
        yield packed()


def opened(rows: bytes) -> tuple[pa.Table, np.ndarray, np.ndarray, np.ndarray]:
    """The rows of a block, with the hashes and bounds that ``grams`` gives; texts are hashed a piece at a time, as that takes many times their size."""
    table = pa.ipc.open_stream(rows).read_all()
    found = [grams(piece.column(0).to_pylist()) for piece in table.to_batches()]
    sizes = np.concatenate([np.diff(firsts) for _, _, firsts in found])
    return table, np.concatenate([w for w, _, _ in found]), np.concatenate([p for _, p, _ in found]), np.concatenate([[0], np.cumsum(sizes)])


def count_blocks(batches, ranges: int):
    """For each block and range of hashes: the hashes (as steps from one to the next) and how often each occurs, in all texts and in those of the target."""
    for batch in batches:
        for block, rows in zip(batch.column(0), batch.column(1)):
            table, words, pairs, firsts = opened(rows.as_py())
            target = np.repeat(np.asarray(table.column(1).to_pylist(), bool), np.diff(firsts))
            paired = (pairs & PAIR) > 0
            found, chosen = np.concatenate([words, pairs[paired]]), np.concatenate([target, target[paired]])
            names, everything = np.unique(found, return_counts=True)
            near, often = np.unique(found[chosen], return_counts=True)
            times = everything, np.zeros(len(names), np.int64)
            times[1][np.searchsorted(names, near)] = often
            del table, words, pairs, firsts, target, paired, found, chosen
            place = ((names >> np.uint64(32)) * np.uint64(ranges)) >> np.uint64(32)
            cuts = np.searchsorted(place, np.arange(ranges + 1, dtype=np.uint64))
            full = np.flatnonzero(np.diff(cuts))
            steps = [pack(np.diff(names[cuts[i]:cuts[i + 1]], prepend=np.uint64(0))) for i in full]
            counts = [pa.array([pack(t[cuts[i]:cuts[i + 1]]) for i in full], pa.binary()) for t in times]
            yield pa.RecordBatch.from_arrays(
                [pa.array(full.astype(np.int32)), pa.array(np.full(len(full), block.as_py(), np.int64)), pa.array(steps, pa.binary()), *counts],
                names=["range", "block", "steps", "everything", "target"])


def add_up(rows: pa.Table) -> pa.Table:
    """The corpus counts of one range of hashes, for each block in the order of its own; the first row also has the range's vocabulary and numbers of words."""
    names = [np.cumsum(unpack(x.as_py()), dtype=np.uint64) for x in rows["steps"]]
    known, which = np.unique(np.concatenate(names), return_inverse=True)
    cuts = np.cumsum([len(n) for n in names])[:-1]
    word = (known & PAIR) == 0
    sums = [np.bincount(which, np.concatenate([unpack(x.as_py()) for x in rows[c]]), len(known)).astype(np.int64) for c in ("everything", "target")]
    totals = [pa.array([pack(x) for x in np.split(t[which], cuts)], pa.binary()) for t in sums]
    once = [pa.array([int(x), *[0] * (len(names) - 1)], pa.int64()) for x in (word.sum(), *(t[word].sum() for t in sums))]
    return pa.table([rows["range"], rows["block"], *totals, *once], names=["range", "block", "everything", "target", "vocabulary", "n_everything", "n_target"])


def times_in_text(values: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """How often each value (a small number) occurs in its text."""
    _, which, times = np.unique(owner * (int(values.max(initial=0)) + 1) + values, return_inverse=True, return_counts=True)
    return times[which]


def losses(words: np.ndarray, pairs: np.ndarray, first: np.ndarray, own: tuple[np.ndarray, ...], total: int, vocabulary: int, unit: float) -> np.ndarray:
    """Negative log chance of each word, as if its own text had not been counted.

    ``words`` and ``pairs`` are the corpus counts of each word and pair, to be multiplied by ``unit``.  ``own`` holds, for each word, how
    often its text has the word and the pair, and the text's length; 0 where the text was not counted.
    """
    in_text, pairs_in_text, length = own
    others = np.maximum(words - in_text, 0) * unit
    alone = (others + 1) / (np.maximum(total - length, 0) * unit + vocabulary)
    before = np.zeros(len(words))
    before[1:] = others[:-1]
    after = (np.clip((pairs - pairs_in_text) * unit, 0, before) + PRIOR * alone) / (before + PRIOR)
    return -np.log(np.where(first, alone, after))


def score(docs: DataFrame, text: Column, target: Column, keep: dict[str, Column]) -> DataFrame:
    """The ``keep`` columns, ``n_words``, the mean loss of a word under each model, and their difference ``score``: the lower, the closer to the target.

    The models are those of the documents for which ``target`` holds and of all documents, counted over every whole text.  Each text
    is scored as if it had not been counted, so documents of the target have no advantage from knowing
    themselves.  Texts without words have null losses and a null score.  Repeated rows count each time, an empty table gives
    an empty result, and ``keep`` columns may have any names.
    """
    frame = docs.select(F.coalesce(text, F.lit("")).alias("_text"), target.alias("_target"), *[c.alias(f"_k{i}") for i, c in enumerate(keep.values())])
    blocks = materialize(frame.mapInArrow(in_blocks, "block long, rows binary"))
    ranges = max(RANGES, blocks.count() // 16)
    counts = blocks.mapInArrow(lambda batches: count_blocks(batches, ranges), "range int, block long, steps binary, everything binary, target binary")
    totals = materialize(counts.groupBy("range").applyInArrow(
        add_up, "range int, block long, everything binary, target binary, vocabulary long, n_everything long, n_target long"))
    vocabulary, everything, chosen = (x or 0 for x in totals.agg(F.sum("vocabulary"), F.sum("n_everything"), F.sum("n_target")).first())
    models = ((chosen, 1.0), (everything, chosen / everything if everything else 1.0))
    made = T._parse_datatype_string("n_words long, target_loss double, background_loss double, score double")
    schema = T.StructType([*frame.schema[2:], *made])

    def run(block: pa.Table, totals: pa.Table) -> pa.Table:
        table, words, pairs, firsts = opened(block["rows"][0].as_py())
        sizes = np.diff(firsts)
        owner = np.repeat(np.arange(len(sizes)), sizes)
        _, *found = distinct(words, pairs)
        totals = totals.sort_by("range")
        times = [np.concatenate([np.zeros(0), *[unpack(x.as_py()) for x in totals[c]]]) for c in ("target", "everything")]
        in_text = [times_in_text(which, owner) for which in found]
        own = *in_text, sizes[owner]
        counted = np.asarray(table.column(1).to_pylist(), bool)[owner]
        first = (pairs & PAIR) == 0
        near, far = (
            np.bincount(owner, losses(t[found[0]], t[found[1]], first, tuple(x * c for x in own), total, vocabulary, unit), len(sizes)) / np.maximum(sizes, 1)
            for t, c, (total, unit) in zip(times, (counted, 1), models))
        scores = [pa.array(sizes.astype(np.int64)), *[pa.array(x, mask=sizes == 0) for x in (near, far, near - far)]]
        return pa.table([*table.columns[2:], *scores], names=schema.names)

    totals = totals.select("block", "range", "everything", "target")
    return blocks.groupBy("block").cogroup(totals.groupBy("block")).applyInArrow(run, schema).withColumnsRenamed({f"_k{i}": n for i, n in enumerate(keep)})
