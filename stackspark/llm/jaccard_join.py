"""Link documents whose sets of word shingles have a high Jaccard similarity, and name their groups.

Two sets can only reach the threshold if they share one of the first few shingles of each, in any
order common to all sets.  Documents meet in tiles: one for each such shingle and band of sizes.  In a
tile, sizes, positions and the bit counts of hashed bitmaps bound each pair's overlap from above, and only pairs that may reach
the threshold have their sorted arrays intersected.  Equal sets count as one throughout.

A tile of many near copies is not compared pair by pair.  All its sets are first compared
with one of them.  Only those that are not in that one's group afterwards are compared with the rest.
"""

from __future__ import annotations

from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stackspark.llm.arrow import map_texts
from stackspark.llm.components import components
from stackspark.llm.hashing import mixed
from stackspark.llm.shingles import shingle_sets
from stackspark.operators.common import materialize

COMMON_IN_TASK = 4  # texts of one piece that share a shingle before it is reported as common
COMMON = 200_000  # most common shingles that are sorted last; a hint for speed, results do not depend on it
BROADCAST_IDS = 500_000
BITS = ["bits0", "bits1"]


def signed(x: np.ndarray) -> pa.Array:
    return pa.array(x.view(np.int64))


def describe(texts: pa.Array, width: int) -> list[pa.Array]:
    """For each text: set size, hash of the set, a 128-bit bitmap, a longer one, and on the first row the shingles common in this piece.

    A bit of the bitmap is the parity of the shingles hashed to it, so the bits in which two maps
    differ number at most as many as the shingles in which the sets differ.
    """
    tokens, cuts = shingle_sets([t.encode() for t in texts.to_pylist()], width)
    sizes = np.diff(cuts)
    full = np.flatnonzero(sizes)
    hashed = mixed(tokens)

    def folded(values: np.ndarray, how: np.ufunc) -> np.ndarray:
        out = np.zeros(len(sizes), np.uint64)
        if len(full):
            out[full] = how.reduceat(values, cuts[:-1][full])
        return out

    bit = np.uint64(1) << (hashed & np.uint64(63))
    word = (hashed >> np.uint64(6)) & np.uint64(1)
    maps = [folded(np.where(word == np.uint64(i), bit, np.uint64(0)), np.bitwise_xor) for i in range(len(BITS))]
    names, times = np.unique(tokens, return_counts=True)
    many = times >= COMMON_IN_TASK
    items = pa.StructArray.from_arrays([signed(names[many]), pa.array(times[many])], names=["token", "times"])
    offsets = pa.array(np.concatenate([[0], np.full(len(sizes), many.sum())]).astype(np.int32))
    return [pa.array(sizes), signed(mixed(folded(hashed, np.add) + sizes.astype(np.uint64))), *map(signed, maps),
            parity_maps(hashed, np.repeat(np.arange(len(sizes)), sizes), sizes), pa.ListArray.from_arrays(offsets, items)]


def parity_maps(hashed: np.ndarray, owner: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """A bitmap for each text with at least as many bits as shingles, so that long texts are told apart as well as short ones."""
    bits = np.int64(1) << np.ceil(np.log2(np.maximum(sizes, 128))).astype(np.int64)
    ends = np.cumsum(bits)
    at = (ends - bits)[owner] + (hashed & (bits[owner] - 1).astype(np.uint64)).astype(np.int64)
    odd = np.bincount(at, minlength=int(ends[-1]) if len(ends) else 0) & 1
    packed = np.packbits(odd.astype(np.uint8), bitorder="little")
    offsets = np.concatenate([[0], ends // 8]).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(offsets), pa.py_buffer(packed)])


def differing_bits(one: bytes, other: bytes) -> int:
    """Bits in which two bitmaps differ; the longer is folded to the other's length first, which keeps parities."""
    a, b = np.frombuffer(one, np.uint64), np.frombuffer(other, np.uint64)
    while len(a) > len(b):
        a = a[: len(a) // 2] ^ a[len(a) // 2:]
    while len(b) > len(a):
        b = b[: len(b) // 2] ^ b[len(b) // 2:]
    return int(np.bitwise_count(a ^ b).sum())


def bounded(batch: pa.RecordBatch, percent: int) -> pa.RecordBatch:
    """The pairs of a batch (a, b, both sizes, both maps) whose bit counts leave room for enough overlap."""
    sizes = batch.column(2).to_numpy()
    apart = np.array([differing_bits(x.as_py(), y.as_py()) for x, y in zip(batch.column(3), batch.column(4))], np.int64)
    return batch.select([0, 1]).filter(pa.array((100 + percent) * (sizes - apart) >= 2 * percent * sizes))


def leading(texts: pa.Array, width: int, percent: int, common: np.ndarray, place: np.ndarray):
    """The shingles among which any similar set must share one, with their positions in the common order.

    ``common`` (sorted) holds the shingles that come last, in the order of ``place``.
    """
    tokens, cuts = shingle_sets([t.encode() for t in texts.to_pylist()], width)
    sizes = np.diff(cuts)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    late = np.zeros(len(tokens), np.int32)
    if len(common):
        at = np.minimum(np.searchsorted(common, tokens), len(common) - 1)
        late = np.where(common[at] == tokens, place[at] + 1, 0).astype(np.int32)
        if late.any():
            order = np.lexsort((late, owner))  # stable, so the others keep their order
            tokens = tokens[order]
    position = np.arange(len(tokens)) - cuts[:-1][owner]
    first = np.flatnonzero(position < (sizes - (sizes * percent + 99) // 100 + 1)[owner])
    return owner[first], [signed(tokens[first]), pa.array(position[first].astype(np.int32))]


def beside(ids: DataFrame) -> DataFrame:
    """``ids`` (a written table of single numbers) for a join with texts: sent to every task if it is short, else shuffled."""
    return F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids


def similar(docs: DataFrame, doc_id: Column, text: Column, width: int = 5, percent: int = 80) -> DataFrame:
    """One row for each document: ``doc_id``, ``n_shingles`` and ``component_id``, the smallest doc_id reachable by links.

    Documents are linked when ``100 * intersection >= percent * union`` for their sets of ``width``-word shingles.
    Null, empty and blank texts have no shingles and are linked with nothing.  Repeated rows are linked.  A null doc_id is never a
    group's name unless all its ids are null.  An empty table gives an empty result.
    """
    made = "n_shingles long, node long, " + ", ".join(f"{b} long" for b in BITS) + ", map binary, common array<struct<token: long, times: long>>"
    sets = materialize(map_texts(docs, {"doc_id": doc_id}, text, made, lambda: lambda t: (None, describe(t, width))))
    common = (
        sets.select(F.explode("common").alias("c")).groupBy("c.token").agg(F.sum("c.times").alias("times"))
        .orderBy(F.desc("times"), "token").limit(COMMON).toPandas()
    )
    known = common["token"].to_numpy(np.int64).view(np.uint64)
    by_token = np.argsort(known)
    shared = docs.sparkSession.sparkContext.broadcast((known[by_token], (len(known) - 1 - by_token).astype(np.int32)))

    # Equal sets are one node, named by its smallest document.
    nodes = materialize(
        sets.filter("n_shingles > 0").groupBy("node", "n_shingles").agg(F.min("doc_id").alias("id"), *[F.first(b).alias(b) for b in [*BITS, "map"]])
        .filter("id IS NOT NULL")
    )
    copies = materialize(sets.join(nodes, ["node", "n_shingles"]).filter("doc_id != id").select(F.col("doc_id").alias("_copy")).distinct())
    single = docs.select(doc_id.alias("id"), text.alias("text")).join(beside(copies), F.col("id") == F.col("_copy"), "left_anti")
    prefix = materialize(map_texts(single, {"id": F.col("id")}, F.col("text"), "token long, position int", lambda: lambda t: leading(t, width, percent, *shared.value)))
    meeting = prefix.groupBy("token").agg(F.min("id").alias("_low"), F.max("id").alias("_high")).filter("_low < _high").select("token")
    band = F.floor(F.log(F.col("n_shingles").cast("double")) / log(100 / percent) + 1e-9).cast("int")
    tiles = materialize(
        prefix.join(meeting, "token").join(nodes.drop("node", "map"), "id").withColumn("band", band)
        .withColumn("tile", F.explode(F.array(F.col("band"), F.col("band") + 1)))
        .select("token", "tile", "id", "position", "n_shingles", "band", *BITS)
    )

    def may_link(a: str, b: str) -> Column:
        """Bounds on the overlap of two rows of a tile: by size, by what is left behind this shingle, and by bit counts."""
        both = f"({a}.n_shingles + {b}.n_shingles)"
        differing = " + ".join(f"bit_count({a}.{x} ^ {b}.{x})" for x in BITS)
        return F.expr(f"""
            {a}.id != {b}.id AND greatest({a}.band, {b}.band) = {a}.tile
            AND 100 * least({a}.n_shingles, {b}.n_shingles) >= {percent} * greatest({a}.n_shingles, {b}.n_shingles)
            AND {100 + percent} * least({a}.n_shingles - {a}.position, {b}.n_shingles - {b}.position) >= {percent} * {both}
            AND {100 + percent} * ({both} - ({differing})) >= {2 * percent} * {both}""")

    def links(pairs: DataFrame) -> DataFrame:
        """Those (a, b) whose sorted arrays overlap enough.  The longer bitmaps leave few pairs whose arrays are fetched."""
        one, other = (nodes.select(F.col("id").alias(x), F.col("n_shingles").alias(f"n_{x}"), F.col("map").alias(f"map_{x}")) for x in "ab")
        pairs = pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct().join(one, "a").join(other, "b")
        pairs = materialize(
            pairs.select("a", "b", (F.col("n_a") + F.col("n_b")).alias("n"), "map_a", "map_b")
            .mapInArrow(lambda batches: map(lambda x: bounded(x, percent), batches), "a long, b long"))
        ids = materialize(pairs.select(F.col("a").alias("id")).union(pairs.select("b")).distinct())
        wanted = single.join(beside(ids), "id")
        arrays = materialize(map_texts(wanted, {"id": F.col("id")}, F.col("text"), "tokens array<long>", lambda: lambda t: (None, [whole_sets(t, width)])))
        joined = pairs.join(arrays.withColumnsRenamed({"id": "a", "tokens": "left"}), "a").join(arrays.withColumnsRenamed({"id": "b", "tokens": "right"}), "b")
        return joined.select("a", "b", "left", "right").mapInArrow(lambda batches: map(lambda x: confirmed(x, percent), batches), "a long, b long")

    place = ["token", "tile"]
    hubs = (
        tiles.groupBy(*place).agg(F.min_by(F.struct("id", "position", "n_shingles", "band", *BITS), F.struct("position", "id")).alias("h"), F.count("*").alias("_n"))
        .filter("_n > 1").select(*place, "h.*")
    )
    met = lambda a, b: (F.col(f"{a}.token") == F.col(f"{b}.token")) & (F.col(f"{a}.tile") == F.col(f"{b}.tile"))
    stars = hubs.alias("h").join(tiles.alias("x"), met("h", "x") & may_link("h", "x"))
    first = materialize(links(stars.select(F.col("h.id").alias("a"), F.col("x.id").alias("b"))))
    grouped = materialize(components(first).withColumnRenamed("id", "_id"))
    # Tiles of two are settled; larger ones are when all their sets are in one group.
    grown = tiles.join(beside(grouped), F.col("id") == F.col("_id"), "left").withColumn("group", F.coalesce("component", "id")).drop("_id", "component")
    unsettled = (
        grown.groupBy(*place).agg(F.min_by("group", F.struct("position", "id")).alias("hub_group"), F.min("group").alias("_low"), F.max("group").alias("_high"), F.count("*").alias("_n"))
        .filter("_n > 2 AND _low < _high").select(*place, "hub_group")
    )
    open_tiles = materialize(grown.join(unsettled, place))
    rest = (
        open_tiles.filter("group != hub_group").alias("r")
        .join(open_tiles.alias("x"), met("r", "x") & (F.col("r.group") != F.col("x.group")) & may_link("r", "x"))
        .select(F.col("r.id").alias("a"), F.col("x.id").alias("b"))
    )
    groups = components(first.union(links(rest)))
    named = nodes.select("node", "n_shingles", "id").join(groups, "id", "left").select("node", "n_shingles", F.coalesce("component", "id").alias("component_id"))
    return sets.select("doc_id", "n_shingles", "node").join(named, ["node", "n_shingles"], "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def whole_sets(texts: pa.Array, width: int) -> pa.Array:
    tokens, cuts = shingle_sets([t.encode() for t in texts.to_pylist()], width)
    return pa.ListArray.from_arrays(pa.array(cuts.astype(np.int32)), signed(tokens))


def confirmed(batch: pa.RecordBatch, percent: int) -> pa.RecordBatch:
    """The pairs of a batch whose arrays overlap enough."""
    keep = []
    for left, right in zip(batch.column(2), batch.column(3)):
        a, b = left.values.to_numpy(), right.values.to_numpy()
        both = len(np.intersect1d(a, b, assume_unique=True))
        keep.append(100 * both >= percent * (len(a) + len(b) - both))
    return batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))
