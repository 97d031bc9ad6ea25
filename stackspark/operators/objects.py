"""Find bright objects as connected bodies across the slices of a stack.

Each slice is labelled on its own, next to its pixels.  What touches between slices is then only links between
labels, so the search for whole bodies never moves a voxel.  A voxel goes by ``z * 2^32 + y * width + x``, which rises by z, then y,
then x, so the smallest number of a body is its first voxel.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stackspark.functions import kernels
from stackspark.operators.common import materialize
from stackspark.operators.neighbors import with_previous

PART = {"part": pa.int32(), "x_min": pa.int32(), "x_max": pa.int32(), "y_min": pa.int32(), "y_max": pa.int32(), "voxels": pa.int64(), "total": pa.float64()}
PART_TYPE = "struct<part: int, x_min: int, x_max: int, y_min: int, y_max: int, voxels: long, total: double>"
KEY = ["stack_id", "id"]


def linked(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest number that each of 0 .. size - 1 can reach over the links between ``a`` and ``b``."""
    root = np.arange(size)
    while len(a):
        x, y = root[a], root[b]
        apart = x != y
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
        while (root[root] != root).any():
            root = root[root]
    return root


def parts_of(bright: np.ndarray, width: int) -> np.ndarray:
    """For each pixel of a slice the first pixel of its connected part, -1 where it is dark."""
    labels = np.full(len(bright), -1, np.int32)
    places = np.flatnonzero(bright)
    labels[places] = np.arange(len(places))
    side = places[places % width < width - 1] if width else places
    side = side[bright[side + 1]]
    below = places[places < len(bright) - width]
    below = below[bright[below + width]]
    root = linked(len(places), np.concatenate([labels[side], labels[below]]), np.concatenate([labels[side + 1], labels[below + width]]))
    labels[places] = places[root]
    return labels


def measured(labels: np.ndarray, values: np.ndarray, width: int) -> list[np.ndarray]:
    """The columns of ``PART`` for the parts of one slice."""
    places = np.flatnonzero(labels >= 0)
    places = places[np.argsort(labels[places], kind="stable")]
    part, first = np.unique(labels[places], return_index=True)
    if not len(part):
        return [np.zeros(0)] * len(PART)
    y, x = np.divmod(places, width)
    extent = [f.reduceat(v, first) for v in (x, y) for f in (np.minimum, np.maximum)]
    return [part, *extent, np.diff(np.append(first, len(places))), np.add.reduceat(values[places].astype(np.float64), first)]


def lists(rows: list[np.ndarray], values: pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, rows)]), pa.int32()), values)


def joined(rows: list[np.ndarray], kind: pa.DataType) -> pa.Array:
    return pa.array(np.concatenate(rows) if rows else np.zeros(0), kind, safe=False)


def label_slices(images: DataFrame, share: float) -> DataFrame:
    """(stack_id, slice_index, width, height, labels, parts): each slice's bright pixels labelled by connected part, and the parts measured.

    A pixel is bright if it is above 0 and at least ``share`` times the largest of its stack.
    """

    def run(batches):
        for batch in batches:
            labels, parts = [], []
            for width, pixels, least in zip(*batch.columns[2:3], *batch.columns[4:]):
                width, values = width.as_py(), pixels.values.to_numpy(zero_copy_only=False)
                limit = least.as_py()
                bright = np.zeros(len(values), bool) if limit is None else (values > 0) & (values.astype(np.float64) >= limit)
                labels.append(parts_of(bright, width))
                parts.append(measured(labels[-1], values, width))
            columns = [joined([p[i] for p in parts], kind) for i, kind in enumerate(PART.values())]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:4], lists(labels, joined(labels, pa.int32())), lists([p[0] for p in parts], pa.StructArray.from_arrays(columns, names=list(PART)))],
                names=["stack_id", "slice_index", "width", "height", "labels", "parts"])

    largest = F.array_max(F.filter("pixels", lambda p: ~F.isnan(p)))
    # One row for each stack: once written, its size is known, and it is sent to the images instead of the images to it.
    limits = materialize(images.groupBy("stack_id").agg((F.max(largest).cast("double") * share).alias("least")))
    rows = images.select("stack_id", "slice_index", "width", "height", "pixels").join(limits, "stack_id")
    return rows.mapInArrow(run, f"stack_id long, slice_index int, width int, height int, labels array<int>, parts array<{PART_TYPE}>")


def touching_parts(slices: DataFrame) -> DataFrame:
    """(stack_id, a, b): parts of neighbouring slices that share a pixel place."""

    def run(batches):
        for batch in batches:
            out = []
            for stack, z, here, before, there in zip(*batch.columns):
                if before.is_valid:
                    a, b = (kernels.unpacked(pa.array([v.as_py()], pa.binary()))[0].astype(np.int64) for v in (there, here))
                    both = (a >= 0) & (b >= 0)
                    pairs = np.unique(a[both] << 32 | b[both])
                    out.append((np.full(len(pairs), stack.as_py()), (before.as_py() << 32) + (pairs >> 32), (z.as_py() << 32) + (pairs & 0xFFFFFFFF)))
            yield pa.RecordBatch.from_arrays([joined([o[i] for o in out], pa.int64()) for i in range(3)], names=["stack_id", "a", "b"])

    pairs = with_previous(slices.withColumnRenamed("labels", "pixels")).select("stack_id", "slice_index", "pixels", "before", "before_pixels")
    return pairs.mapInArrow(run, "stack_id long, a long, b long")


def smallest_linked(links: DataFrame) -> DataFrame:
    """(stack_id, id, first) for every id that has a smaller one within reach of ``links`` (stack_id, a, b): the smallest of them.

    Links are moved in turn from larger and from smaller neighbours to the smallest, until each id has one link, to its first.
    Their number never grows, and rounds grow with the logarithm of the longest chain.
    """
    near = materialize(links.filter("a != b").select("stack_id", F.greatest("a", "b").alias("id"), F.least("a", "b").alias("first")).distinct())
    while near.groupBy(KEY).count().filter("count > 1").take(1) or near.join(near.select("stack_id", F.col("first").alias("id")), KEY, "left_semi").take(1):
        both = near.union(near.select("stack_id", "first", "id"))
        least = both.groupBy(KEY).agg(F.least("id", F.min("first")).alias("least"))
        larger = both.filter("first > id").join(least, KEY)
        near = materialize(larger.select("stack_id", F.col("first").alias("id"), F.col("least").alias("first")).distinct())
        least = near.groupBy(KEY).agg(F.min("first").alias("least"))
        others = near.join(least, KEY).filter("first != least").select("stack_id", F.col("first").alias("id"), "least")
        near = materialize(least.union(others).distinct().withColumnRenamed("least", "first"))
    return near


def objects_of(slices: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The objects (first voxel, extent, number and mean of voxels), and every part of a slice with the object that it belongs to."""
    parts = slices.select("stack_id", "slice_index", "width", F.inline("parts")).withColumn("id", F.shiftleft(F.col("slice_index").cast("long"), 32) + F.col("part"))
    owned = materialize(parts.join(smallest_linked(touching_parts(slices)), KEY, "left").withColumn("object", F.coalesce("first", "id")).drop("id", "first"))
    place = F.col("object").bitwiseAND(0xFFFFFFFF)
    found = owned.groupBy("stack_id", "object").agg(
        F.max("width").alias("width"), F.max("slice_index").alias("z_max"), *[f(c).alias(c) for c, f in (("x_min", F.min), ("x_max", F.max), ("y_min", F.min), ("y_max", F.max))],
        F.sum("voxels").alias("voxels"), (F.sum("total") / F.sum("voxels")).alias("mean"))
    first = [F.shiftright("object", 32).cast("int").alias("z"), F.floor(place / F.col("width")).cast("int").alias("y"), (place % F.col("width")).cast("int").alias("x")]
    return found.select("stack_id", *first, "z_max", "x_min", "x_max", "y_min", "y_max", "voxels", "mean"), owned.select("stack_id", "slice_index", "part", "object")


def labelled_slices(slices: DataFrame, owned: DataFrame) -> DataFrame:
    """(stack_id, slice_index, width, height, objects): for each voxel the number of its object, null where it is dark."""

    def run(batches):
        for batch in batches:
            out = []
            for labels, owners in zip(*batch.columns[4:]):
                labels = np.asarray(labels.values)
                if owners.is_valid:
                    part, number = (np.asarray(owners.values.field(i)) for i in (0, 1))
                    out.append(np.where(labels >= 0, number[np.minimum(np.searchsorted(part, labels), len(part) - 1)], -1))
                else:
                    out.append(np.full(len(labels), -1))
            flat = np.concatenate(out) if out else np.zeros(0, np.int64)
            yield pa.RecordBatch.from_arrays([*batch.columns[:4], lists(out, pa.array(flat, pa.int64(), mask=flat < 0))], names=["stack_id", "slice_index", "width", "height", "objects"])

    owners = owned.groupBy("stack_id", "slice_index").agg(F.array_sort(F.collect_list(F.struct("part", "object"))).alias("owners"))
    rows = slices.select("stack_id", "slice_index", "width", "height", "labels").join(owners, ["stack_id", "slice_index"], "left")
    return rows.mapInArrow(run, "stack_id long, slice_index int, width int, height int, objects array<long>")
