"""Remove long strings that already occur earlier in a corpus, by hashing text around anchors.

Every string of LENGTH bytes has an anchor: the position of its least ANCHOR-byte hash.  Equal strings have equal
anchors, so a string whose anchor is unique is unique.  Anchors are grouped by their hash, then by the hash of the
whole stretch of text in which they are the least.  Single strings of LENGTH bytes are compared only around
anchors whose stretches differ.  About 3 in 100 positions are grouped, where prefix doubling would sort every byte several
times.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stackspark.llm.arrow import map_texts
from stackspark.llm.hashing import Spans, mixed, sliding_min
from stackspark.operators.common import materialize

LENGTH, ANCHOR = 100, 36
REACH = LENGTH - ANCHOR  # how far before an anchor a string may start
PLACE = np.uint64((1 << 24) - 1)


def anchors(texts: list[bytes]) -> tuple[np.ndarray, ...]:
    """Text number, anchor, first and last start of the strings that have it, and hashes of the anchor and of the stretch they cover."""
    joined = np.frombuffer(b"".join(texts), np.uint8)
    none = np.zeros(0, np.int64)
    if len(joined) < LENGTH:
        return none, none, none, none, none.astype(np.uint64), none.astype(np.uint64)
    spans = Spans(joined)
    hashes = spans.windows(ANCHOR)
    ends = np.cumsum([len(t) for t in texts])
    owner = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    found = np.empty(len(joined) - LENGTH + 1, np.int64)
    step = 1 << 23
    for at in range(0, len(found), step):  # a place fits beside 40 bits of the hash; the leftmost wins a tie
        part = hashes[at:at + step + REACH]
        found[at:at + step] = at + (sliding_min((part & ~PLACE) | np.arange(len(part), dtype=np.uint64), REACH + 1) & PLACE).astype(np.int64)[: len(found) - at]
    starts = np.flatnonzero(owner[: len(found)] == owner[LENGTH - 1:])
    anchor = found[starts]
    new = np.flatnonzero(np.concatenate([[True], anchor[1:] != anchor[:-1]])) if len(starts) else none
    low = starts[new]
    high = starts[np.append(new[1:], len(starts)) - 1] if len(starts) else none
    anchor = anchor[new]
    text = owner[anchor]
    stretch = mixed(spans.raw(low, high + LENGTH) ^ mixed((anchor - low).astype(np.uint64)))
    begin = (ends - [len(t) for t in texts])[text]
    return text, anchor - begin, low - begin, high - begin, hashes[anchor], stretch


def signed(x: np.ndarray) -> pa.Array:
    return pa.array(x.view(np.int64))


def anchor_rows(texts: pa.Array):
    """Rows for the first ranking.  In periodic text the same stretch follows itself; all but the first go into one row that is covered already (no key)."""
    text, anchor, low, high, key, stretch = anchors([t.encode() for t in texts.to_pylist()])
    again = np.zeros(len(text), bool)
    again[1:] = (text[1:] == text[:-1]) & (key[1:] == key[:-1]) & (stretch[1:] == stretch[:-1]) & (low[1:] == high[:-1] + 1)
    head = np.flatnonzero(~again | ~np.concatenate([[False], again[:-1]])) if len(text) else np.zeros(0, np.int64)
    run = again[head]
    last = np.append(head[1:], len(text)) - 1 if len(head) else head
    return text[head], [
        pa.array(key[head].view(np.int64), mask=run), signed(stretch[head]),
        *[pa.array(x.astype(np.int32)) for x in (anchor[head], low[head], np.where(run, high[last], high[head]))]]


def compare(batches):
    """Rank single strings.  Rows come sorted by anchor hash, then by document and place, so the first time a string is met is its earliest start.

    Strings of the last anchor hash are remembered for the next batch.
    """
    held_key, held = None, np.zeros(0, np.uint64)
    for batch in batches:
        if not len(batch):
            continue
        key, anchor, low, high = (batch.column(i).to_numpy() for i in (0, 3, 4, 5))
        covers = batch.column(6).to_pylist()
        counts = (high - low + 1).astype(np.int64)
        sizes = counts + LENGTH - 1
        begin = np.cumsum(sizes) - sizes
        row = np.repeat(np.arange(len(key)), counts)
        offset = np.arange(counts.sum()) - (np.cumsum(counts) - counts)[row]
        at = begin[row] + offset
        spans = Spans(np.frombuffer(b"".join(covers), np.uint8))
        names = mixed(spans.raw(at, at + LENGTH) ^ mixed(key.view(np.uint64)[row] + (anchor - low)[row].astype(np.uint64) - offset.astype(np.uint64)))
        _, first = np.unique(names, return_index=True)
        seen = np.ones(len(names), bool)
        seen[first] = False
        if held_key == key[0]:
            seen |= np.isin(names, held)
        mine = names[key[row] == key[-1]]
        held = np.union1d(held, mine) if held_key == key[-1] else np.unique(mine)
        held_key = key[-1]
        start = low[row] + offset
        hit = np.flatnonzero(seen)
        if not len(hit):
            continue
        opens = np.concatenate([[True], (row[hit][1:] != row[hit][:-1]) | (hit[1:] != hit[:-1] + 1)])
        a = hit[opens]
        z = hit[np.append(np.flatnonzero(opens)[1:], len(hit)) - 1]
        yield pa.RecordBatch.from_arrays([
            batch.column(1).take(pa.array(row[a])), batch.column(2).take(pa.array(row[a])),
            pa.array(start[a].astype(np.int32)), pa.array((start[z] + LENGTH).astype(np.int32))], names=["doc_id", "tag", "start", "end"])


def cut(text: bytes, spans: list[tuple[int, int]], whole: bool = False) -> tuple[bytes, list[tuple[int, int]]]:
    """``text`` without the bytes in ``spans``, and the spans joined where they overlap or touch.

    With ``whole``, characters of which a span has only some bytes stay.
    """
    joined: list[list[int]] = []
    for start, end in sorted(spans):
        if joined and start <= joined[-1][1]:
            joined[-1][1] = max(joined[-1][1], end)
        else:
            joined.append([start, end])
    if whole:
        for span in joined:
            while span[0] < span[1] and text[span[0]] & 0xC0 == 0x80:
                span[0] += 1
            while span[0] < span[1] < len(text) and text[span[1]] & 0xC0 == 0x80:
                span[1] -= 1
        joined = [span for span in joined if span[0] < span[1]]
    edges = [0, *(x for span in joined for x in span), len(text)]
    return b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])), [tuple(x) for x in joined]


def remove_repeats(docs: DataFrame, doc_id: Column, text: Column, carry: dict[str, Column] | None = None, whole_characters: bool = False) -> DataFrame:
    """Remove from each text every byte covered by a LENGTH-byte string that also starts earlier.

    Earlier means in a document with a smaller ``doc_id``, or in the same one before.  Strings are judged
    on the input, not on what is left, and never cross documents.  Returns ``doc_id``, the ``carry`` columns, ``n_bytes``,
    ``kept`` (binary: a cut can fall inside a character, unless ``whole_characters`` stay) and ``removed`` (array of start, end).

    Null texts are empty; null ids come first; repeated rows of one doc_id are one document and lose the same bytes.
    An empty table gives an empty result.
    """
    carry = carry or {}
    carried = [f"_carry{i}" for i in range(len(carry))]
    whole = F.coalesce(text, F.lit(""))
    tag = (F.xxhash64(whole) % 1000003).cast("int")  # tells rows apart whose doc_id is repeated with another text
    rows = docs.select(doc_id.cast("long").alias("doc_id"), tag.alias("tag"), whole.alias("text"), *[c.alias(n) for n, c in zip(carried, carry.values())])
    keep = {"doc_id": F.col("doc_id"), "tag": F.col("tag")}
    found = map_texts(rows, keep, F.col("text"), "key long, stretch long, anchor int, low int, high int", lambda: anchor_rows)
    by_key = Window.partitionBy("key")
    earliest = Window.partitionBy("key", "stretch").orderBy("doc_id", "anchor")
    ranked = materialize(
        found.filter("key IS NOT NULL")
        .withColumn("_low", F.min("stretch").over(by_key)).withColumn("_high", F.max("stretch").over(by_key)).withColumn("_n", F.count("*").over(by_key))
        .filter("_n > 1")
        .withColumn("later", F.rank().over(earliest) > 1)
        .select("doc_id", "tag", "key", "anchor", "low", "high", "later", (F.col("_low") < F.col("_high")).alias("differ"))
    )
    periodic = found.filter("key IS NULL")
    spans = ["doc_id", "tag", F.col("low").alias("start"), (F.col("high") + LENGTH).alias("end")]

    chosen = ranked.filter("differ AND NOT later").groupBy("doc_id", "tag").agg(F.collect_list(F.struct("key", "anchor", "low", "high")).alias("places"))
    raw = rows.select("doc_id", "tag", F.col("text").cast("binary").alias("raw"), *carried)
    near = (
        raw.join(chosen.withColumnsRenamed({"doc_id": "_id", "tag": "_tag"}), F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("tag") == F.col("_tag")))
        .withColumn("p", F.explode("places"))
        .select("p.key", "doc_id", "tag", "p.anchor", "p.low", "p.high", F.expr(f"substring(raw, p.low + 1, p.high - p.low + {LENGTH})").alias("cover"))
    )
    single = near.repartition("key").sortWithinPartitions("key", "doc_id", "anchor").mapInArrow(compare, "doc_id long, tag int, start int, end int")
    covered = (
        ranked.filter("later").select(*spans).union(periodic.select(*spans)).union(single)
        .groupBy("doc_id", "tag").agg(F.collect_set(F.struct("start", "end")).alias("spans")).withColumnsRenamed({"doc_id": "_id", "tag": "_tag"})
    )
    joined = raw.join(covered, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("tag") == F.col("_tag")), "left").select("doc_id", "raw", "spans", *carried)
    made = "n_bytes long, kept binary, removed array<struct<start: int, end: int>>"
    schema = T.StructType([joined.schema[0], *joined.schema[3:], *T._parse_datatype_string(made)])

    def trim(batches):
        for batch in batches:
            raws, spans = batch.column(1).to_pylist(), batch.column(2).to_pylist()
            out = [cut(t, [(s["start"], s["end"]) for s in x or ()], whole_characters) for t, x in zip(raws, spans)]
            yield pa.RecordBatch.from_arrays([
                batch.column(0), *batch.columns[3:], pa.array([len(t) for t in raws], pa.int64()), pa.array([k for k, _ in out], pa.binary()),
                pa.array([[{"start": a, "end": b} for a, b in s] for _, s in out], pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))],
                names=schema.names)

    return joined.mapInArrow(trim, schema).withColumnsRenamed(dict(zip(carried, carry)))
