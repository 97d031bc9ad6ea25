"""Estimate where the slices of a stack truly lie from how similar they are.

Similarity falls with distance.  The stack's own mean scores say how fast, so each scored pair becomes a distance, and the positions are
those that fit all distances best by least squares.

The normal equations only link slices inside the band.  Slices are cut into cells as wide as the band, so a cell is linked
with its two neighbours alone.  Groups of GROUP cells are solved at once: each eliminates all its cells but the last, and what is left is
the same kind of problem with a quarter of the cells.  The number of rounds grows with the logarithm of the longest stack, and a task's matrix is
bounded by the band, however many slices there are.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stackspark.operators.common import materialize

GROUP = 4
BINS = 64  # of scores between -1 and 1, by which a pair finds its piece of the curve
FLAT = 1e-9  # a point of the curve lies at least so much below the one before
ENTRY = "stack_id long, i long, j long, a double, b double"
PLACED = "stack_id long, i long, x double, piece long"


def curve_pieces(scores: DataFrame) -> DataFrame:
    """(stack_id, d0, v0, d1, v1): straight pieces of each stack's fall of similarity from v0 at distance d0 to v1 at d1.

    The curve starts at (0, 1) and takes each distance whose mean score is below all before.  A last, level piece holds all lower scores.
    """
    points = scores.groupBy("stack_id", (F.col("j") - F.col("i")).cast("double").alias("d")).agg(F.avg("ncc").alias("v"))
    by_stack = points.groupBy("stack_id").agg(F.sort_array(F.collect_list(F.struct("d", "v"))).alias("points"))  # fewer than the band is wide
    start = F.array(F.struct(F.lit(0.0).alias("d"), F.lit(1.0).alias("v")))
    lower = F.aggregate("points", start, lambda kept, p: F.when(p["v"] < F.element_at(kept, -1)["v"] - FLAT, F.concat(kept, F.array(p))).otherwise(kept))
    curve = by_stack.select("stack_id", lower.alias("c"))
    after = F.concat(F.slice("c", F.lit(2), F.size("c")), F.array(F.struct(F.element_at("c", -1)["d"].alias("d"), F.lit(-2.0).alias("v"))))
    return curve.select("stack_id", F.explode(F.arrays_zip(F.col("c").alias("from"), after.alias("to"))).alias("p")).select(
        "stack_id", F.col("p.from.d").alias("d0"), F.col("p.from.v").alias("v0"), F.col("p.to.d").alias("d1"), F.col("p.to.v").alias("v1"))


def distances(scores: DataFrame) -> DataFrame:
    """(stack_id, i, j, distance) for scores (stack_id, i, j, ncc) without nulls: where the stack's curve has the pair's score."""
    bin_of = lambda v: F.floor((F.greatest(F.lit(-1.0), F.least(F.lit(1.0), v)) + 1) * (BINS / 2)).cast("int")
    pieces = curve_pieces(scores).withColumn("bin", F.explode(F.sequence(bin_of(F.col("v1")), bin_of(F.col("v0")))))
    score = F.least("ncc", F.lit(1.0))
    inside = (score >= F.col("v1")) & ((score < F.col("v0")) | (F.col("d0") == 0) & (score == F.col("v0")))
    along = F.col("d0") + (F.col("v0") - score) / (F.col("v0") - F.col("v1")) * (F.col("d1") - F.col("d0"))
    return scores.withColumn("bin", bin_of(F.col("ncc"))).join(pieces, ["stack_id", "bin"]).filter(inside).select("stack_id", "i", "j", along.alias("distance"))


def system(entries: pa.Table, inner_until: float) -> tuple[np.ndarray, np.ndarray, np.ndarray, int, np.ndarray]:
    """The symmetric matrix of a group with the slices to eliminate first: slices, matrix, right side, how many to eliminate, and their linked parts.

    Parts that are linked with nothing else have no position of their own; their first slice is held at 0.
    """
    i, j, a, b = (entries.column(c).to_numpy() for c in ("i", "j", "a", "b"))
    names = np.unique(np.concatenate([i, j]))
    inner = (names >= entries.column("start")[0].as_py()) & (names < inner_until)
    names = np.concatenate([names[inner], names[~inner]])
    order = np.argsort(names)
    at, to = (order[np.searchsorted(names, x, sorter=order)] for x in (i, j))
    matrix, right, count = np.zeros((len(names), len(names))), np.zeros(len(names)), int(inner.sum())
    matrix[at, to] = matrix[to, at] = a
    right[at[i == j]] = b[i == j]
    one, other = np.nonzero(np.abs(matrix[:count, :count]) > 1e-12)
    part = np.arange(count)
    while True:
        least = part.copy()
        np.minimum.at(least, one, part[other])
        least = least[least]
        if (least == part).all():
            break
        part = least
    held = np.zeros(count, bool)
    held[part[(np.abs(matrix[:count, count:]) > 1e-12).any(axis=1)]] = True
    loose = np.flatnonzero((part == np.arange(count)) & ~held)
    matrix[loose, loose] += 1
    return names, matrix, right, count, part


def solve(pairs: DataFrame, band: int) -> DataFrame:
    """(stack_id, i, x, piece): positions with the least sum of squares of ``x_j - x_i - distance`` over pairs (stack_id, i, j, distance), 0 <= i < j < i + band.

    ``piece`` is the same for slices linked by pairs, directly or through others; positions of different pieces have nothing to do with each other.
    """
    spark = pairs.sparkSession
    d = F.col("distance")
    entry = lambda i, j, a, b: F.struct(F.col(i).cast("long").alias("i"), F.col(j).cast("long").alias("j"), F.lit(a).alias("a"), b.alias("b"))
    add_up = lambda rows: materialize(rows.groupBy("stack_id", "i", "j").agg(F.sum("a").alias("a"), F.sum("b").alias("b")))
    entries = add_up(pairs.select("stack_id", F.explode(F.array(entry("i", "i", 1.0, -d), entry("j", "j", 1.0, d), entry("i", "j", -1.0, F.lit(0.0)))).alias("e")).select("stack_id", "e.*"))
    cell, last = band - 1, entries.agg(F.max("j")).first()[0] or 0

    def grouped(rows: DataFrame, cell: int, by: str = "j") -> DataFrame:
        number = F.floor(F.col(by) / (cell * GROUP))
        return rows.withColumn("group", number).withColumn("start", number * cell * GROUP)

    def eliminate(cell: int):
        def run(table: pa.Table) -> pa.Table:
            names, matrix, right, n, _ = system(table, table.column("start")[0].as_py() + (GROUP - 1) * cell)
            solved = np.linalg.solve(matrix[:n, :n], np.column_stack([matrix[:n, n:], right[:n]]))
            left = np.column_stack([matrix[n:, n:], right[n:]]) - matrix[n:, :n] @ solved
            names = names[n:]
            at, to = np.nonzero((np.abs(left[:, :-1]) > 1e-12) & (names[:, None] < names) | np.eye(len(names), dtype=bool))
            stack = table.column("stack_id")[0].as_py()
            return pa.table([pa.array([stack] * len(at), pa.int64()), names[at], names[to], left[at, to], np.where(at == to, left[at, -1], 0.0)], names=["stack_id", "i", "j", "a", "b"])

        return run

    levels = []
    while last >= cell * GROUP:
        levels.append((entries, cell))
        entries = add_up(grouped(entries, cell).groupBy("stack_id", "group").applyInArrow(eliminate(cell), ENTRY))
        cell *= GROUP

    def place(inner_cells: int, cell: int):
        def run(table: pa.Table, known: pa.Table) -> pa.Table:
            if not len(table):
                return pa.table([pa.array([], t) for t in (pa.int64(), pa.int64(), pa.float64(), pa.int64())], names=["stack_id", "i", "x", "piece"])
            names, matrix, right, n, part = system(table, table.column("start")[0].as_py() + inner_cells * cell)
            slices, x, piece = (known.column(c).to_numpy() for c in ("i", "x", "piece"))
            order = np.argsort(slices)
            at = order[np.searchsorted(slices, names[n:], sorter=order)] if n < len(names) else np.zeros(0, np.int64)
            found = np.linalg.solve(matrix[:n, :n], right[:n] - matrix[:n, n:] @ x[at])
            label = names[:n].copy()
            linked = np.abs(matrix[:n, n:]) > 1e-12
            outward = np.flatnonzero(linked.any(axis=1))
            if len(outward):
                label[part[outward]] = piece[at[linked[outward].argmax(axis=1)]]
            stack = table.column("stack_id")[0].as_py()
            return pa.table([pa.array([stack] * n, pa.int64()), names[:n], found, label[part]], names=["stack_id", "i", "x", "piece"])

        return run

    placed = spark.createDataFrame([], PLACED)
    for inner, (rows, cell) in [(GROUP, (entries, cell)), *[(GROUP - 1, level) for level in reversed(levels)]]:
        around = placed.withColumn("group", F.explode(F.array(F.floor(F.col("i") / (cell * GROUP)), F.floor(F.col("i") / (cell * GROUP)) + 1)))
        new = grouped(rows, cell).groupBy("stack_id", "group").cogroup(around.groupBy("stack_id", "group")).applyInArrow(place(inner, cell), PLACED)
        placed = materialize(placed.union(new))
    return placed


def estimate_coords(slices: DataFrame, scores: DataFrame, band: int) -> DataFrame:
    """(stack_id, slice_index, coord): the estimated position, in slices, of every row of ``slices`` (stack_id, slice_index).

    ``scores`` has (stack_id, i, j, ncc) for pairs with j - i < band; null scores are left out.  In each group of slices linked by pairs, the lowest lies where
    its index says, counted from the stack's lowest slice.  A slice without pairs is such a group.
    """
    lowest = slices.groupBy("stack_id").agg(F.min("slice_index").cast("long").alias("lowest"))
    known = materialize(scores.filter("ncc IS NOT NULL").select("stack_id", "i", "j", "ncc"))
    pairs = distances(known).join(lowest, "stack_id").select("stack_id", (F.col("i") - F.col("lowest")).alias("i"), (F.col("j") - F.col("lowest")).alias("j"), "distance")
    placed = solve(pairs, max(band, 2))
    first = placed.groupBy("stack_id", "piece").agg((F.min("i") - F.min_by("x", "i")).alias("shift"))
    found = placed.join(first, ["stack_id", "piece"]).select("stack_id", "i", (F.col("x") + F.col("shift")).alias("x"))
    numbered = slices.join(lowest, "stack_id").withColumn("i", F.col("slice_index") - F.col("lowest"))
    return numbered.join(found, ["stack_id", "i"], "left").select("stack_id", "slice_index", F.coalesce("x", F.col("i").cast("double")).alias("coord"))
