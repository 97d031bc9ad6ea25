"""Find all similar pairs of images in a stack, however far apart, and compare few of them pixel by pixel.

If two images correlate by t or more, a straight line over the pixels of one explains all but 1 - t^2 of the spread of the other.  What a
line leaves unexplained in means over blocks of pixels is never more than what it leaves in the pixels.  So a pair whose
block means are already further from every line can't reach t.  Blocks with a missing pixel are left out, which only weakens the bound.

Slices are cut into groups, and each group meets each other group of its stack once: first with its block means, then with the images that
still have a possible partner there.  So an image is sent to as many tasks as there are groups, however many partners it has.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stackspark.functions import kernels
from stackspark.operators.common import materialize
from stackspark.operators.ncc import sections
from stackspark.operators.neighbors import correlation
from stackspark.operators.pixels import pack
from stackspark.operators.tiles import tile

MEANS = 64      # most block means kept of an image
GROUP = 512     # slice indexes in a group; more if an image is smaller than a chunk, as many as have the same number of pixels
RUN = 256       # images whose means are compared with those of a group at once
CHUNK = 8192    # pixels of each image that are compared at once
PAIRS = 1 << 20 # pairs after which a group's further pairs are compared on their own
SLACK = 1e-9    # of the spread, for rounding

CALL = ["stack_id", "g", "h", "part"]


def summary(values: np.ndarray, width: int, height: int) -> tuple[np.ndarray, float]:
    """Block means of an image, less their mean, NaN where a pixel is missing; and the spread of its pixels for each pixel of a block.

    The spread is 0 if the image has no contrast, so that it correlates with nothing.
    """
    values = np.where(values >= kernels.MIN_VALID, values, np.nan)
    valid = values[~np.isnan(values)]
    if not len(valid) or valid.min() == valid.max():
        return np.zeros(0), 0.0
    level = 0
    while (width >> level) * (height >> level) > MEANS:
        level += 1
    means = kernels.downsample_block(values[None], width, height, level)[0][0]
    known = means[~np.isnan(means)]
    return means - (known.mean() if len(known) else 0), float(((valid - valid.mean()) ** 2).sum()) / 4**level


def summaries(images: DataFrame) -> DataFrame:
    """(stack_id, idx, own, means, spread) for each image (stack_id, slice_index, width, height, pixels) that has contrast; ``own`` is its group."""

    def run(batches):
        for batch in batches:
            found = [summary(p.values.to_numpy(zero_copy_only=False).astype(np.float64), w.as_py(), h.as_py()) for w, h, p in zip(*batch.columns[3:])]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], kernels.float_list_array([m for m, _ in found], pa.float64()), pa.array([s for _, s in found], pa.float64())],
                names=["stack_id", "idx", "own", "means", "spread"])

    idx, size = F.col("slice_index").cast("long"), F.greatest(F.size("pixels"), F.lit(1))
    group = F.floor(idx / (F.greatest(F.floor(CHUNK / size), F.lit(1)) * GROUP))
    rows = images.select("stack_id", idx.alias("idx"), group.alias("own"), "width", "height", "pixels")
    return rows.mapInArrow(run, "stack_id long, idx long, own long, means array<double>, spread double").filter("spread > 0")


def may_reach(a: np.ndarray, b: np.ndarray, spread_a: np.ndarray, spread_b: np.ndarray, t: float) -> np.ndarray:
    """Whether each row of means ``a`` may correlate with each row of ``b`` by ``t`` or more."""
    known_a, known_b = (~np.isnan(x) for x in (a, b))
    if known_a.all() and known_b.all():
        return whole_may_reach(a, b, spread_a, spread_b, t)
    a, b, known_a, known_b = np.where(known_a, a, 0), np.where(known_b, b, 0), known_a.astype(float), known_b.astype(float)
    n = np.maximum(known_a @ known_b.T, 1)
    sa, sb, saa, sbb = a @ known_b.T, known_a @ b.T, (a * a) @ known_b.T, known_a @ (b * b).T
    va, vb = saa - sa * sa / n, sbb - sb * sb / n
    common = np.maximum(a @ b.T - sa * sb / n, 0) ** 2
    possible = np.ones(n.shape, bool)
    for own, squares, other, spread in ((va, saa, vb, spread_b[None, :]), (vb, sbb, va, spread_a[:, None])):
        # Means with hardly any contrast rule nothing out, as rounding would decide.
        explained = np.divide(common, own, out=other.copy(), where=own > 1e-6 * squares)
        possible &= other - explained <= (1 - t * t + SLACK) * spread
    return possible


def whole_may_reach(a: np.ndarray, b: np.ndarray, spread_a: np.ndarray, spread_b: np.ndarray, t: float) -> np.ndarray:
    """The same for means without gaps: each image then has its own least correlation of means, and a pair must reach both."""

    def scaled(means: np.ndarray, spread: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        squares = (means * means).sum(axis=1)
        means = means - means.mean(axis=1, keepdims=True)
        own = (means * means).sum(axis=1)
        clear = own > 1e-6 * squares  # means with hardly any contrast rule nothing out, as rounding would decide
        own = np.where(clear, own, 1)
        least = 1 - (1 - t * t + SLACK) * spread / own
        return means / np.sqrt(own)[:, None], np.where(least > 0, np.sqrt(np.maximum(least, 0)) - SLACK, -np.inf), clear

    (a, least_a, clear_a), (b, least_b, clear_b) = scaled(a, spread_a), scaled(b, spread_b)
    both = a @ b.T
    possible = (both >= least_a[:, None]) & (both >= least_b)
    possible[~clear_a] = True
    possible[:, ~clear_b] = True
    return possible


def possible_partners(images: DataFrame, t: float) -> DataFrame:
    """(stack_id, g, h, part, idx, partners): which images are left to compare in full.  Only block means are compared for this.

    Rows equal in the first four columns are compared together: images of group ``g`` with the later slices that may correlate
    with them by ``t`` or more, and these slices of group ``h``, whose own ``partners`` are null.
    """
    schema = pa.schema([(c, pa.int64()) for c in [*CALL, "idx"]] + [("partners", pa.list_(pa.int64()))])

    def rows(key: tuple, part: int, held: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        i, j = (np.concatenate(x) for x in zip(*held))
        order = np.argsort(i, kind="stable")
        i, j = i[order], j[order]
        left, start = np.unique(i, return_index=True)
        right = np.unique(j)
        lists = pa.ListArray.from_arrays(pa.array(np.append(start, len(i)), pa.int32()), pa.array(j))
        count = len(left) + len(right)
        return pa.RecordBatch.from_arrays(
            [*(pa.array(np.full(count, k)) for k in (*key, part)), pa.array(np.concatenate([left, right])), pa.concat_arrays([lists, pa.nulls(len(right), lists.type)])], schema=schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for key, table in sections(batches, CALL[:3]):
            own, idx, spread = (table.column(c).to_numpy() for c in ("own", "idx", "spread"))
            means = kernels.dense_rows(table.column("means"))
            gaps = np.isnan(means).any(axis=1)
            lower, upper = ([np.flatnonzero((own == k) & (gaps == g)) for g in (False, True)] for k in key[1:])
            part, held = 0, []
            for left in (r[at:at + RUN] for r in lower for at in range(0, len(r), RUN)):
                for right in upper:
                    possible = may_reach(means[left], means[right], spread[left], spread[right], t)
                    i, j = np.nonzero(possible & (idx[left][:, None] < idx[right]))
                    held.append((idx[left[i]], idx[right[j]]))
                if sum(len(i) for i, _ in held) >= PAIRS:
                    yield rows(key, part, held)
                    part, held = part + 1, []
            if any(len(i) for i, _ in held):
                yield rows(key, part, held)

    kept = materialize(summaries(images))
    groups = kept.select("stack_id", F.col("own").alias("other")).distinct()
    beside = kept.join(groups, "stack_id").withColumn("g", F.least("own", "other")).withColumn("h", F.greatest("own", "other")).drop("other")
    met = beside.repartition(*CALL[:3]).sortWithinPartitions(*CALL[:3])
    return met.mapInArrow(run, "stack_id long, g long, h long, part long, idx long, partners array<long>")


def candidates(images: DataFrame, t: float) -> DataFrame:
    """(stack_id, i, j), i < j: every pair that may correlate by ``t`` or more."""
    return possible_partners(images, t).select("stack_id", F.col("idx").alias("i"), F.explode("partners").alias("j"))


def compared(images: DataFrame, partners: DataFrame, t: float) -> DataFrame:
    """(stack_id, i, j, n, ncc) of the pairs listed by ``possible_partners`` that correlate by ``t`` or more."""
    names = ["stack_id", "i", "j", "n", "ncc"]

    def reached(stack: int, i: np.ndarray, j: np.ndarray, sums: list[np.ndarray]) -> pa.RecordBatch:
        ncc = correlation(*sums)
        at = np.flatnonzero(ncc >= t)
        return pa.RecordBatch.from_arrays(
            [pa.array(np.full(len(at), stack)), *(pa.array(x[at], pa.int32()) for x in (i, j)), pa.array(sums[0][at].astype(np.int64)), pa.array(ncc[at])], names=names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        call, pairs, sums = None, None, None
        for key, table in sections(batches, [*CALL, "chunk_id"]):
            if key[:-1] != call:
                if call:
                    yield reached(call[0], *pairs, sums)
                call, sums = key[:-1], None
            lists, idx = table.column("partners").combine_chunks(), table.column("idx").to_numpy()
            left, right = (np.flatnonzero(x.to_numpy(zero_copy_only=False)) for x in (lists.is_valid(), lists.is_null()))
            i = np.repeat(left, pc.list_value_length(lists).drop_null().to_numpy())
            j = right[np.searchsorted(idx[right], lists.flatten().to_numpy())]
            found = kernels.listed_statistics(kernels.unpacked(table.column("pixels")), i, j)
            pairs, sums = (idx[i], idx[j]), found if sums is None else [a + b for a, b in zip(sums, found)]
        if call:
            yield reached(call[0], *pairs, sums)

    chunks = pack(tile(images.select("stack_id", F.col("slice_index").cast("long").alias("idx"), "pixels"), CHUNK, id_cols=["stack_id", "idx"]))
    met = partners.join(chunks, ["stack_id", "idx"]).repartition(*CALL).sortWithinPartitions(*CALL, "chunk_id", "idx")
    return met.mapInArrow(run, "stack_id long, i int, j int, n long, ncc double")


def similar_pairs(images: DataFrame, t: float) -> DataFrame:
    """(stack_id, i, j, n, ncc) for all pairs of a stack's images (missing pixels NaN) that correlate by ``t`` or more."""
    if not 0 < t <= 1:
        raise ValueError("the least correlation must lie above 0 and be at most 1")
    return compared(images, materialize(possible_partners(images, t)), t)
