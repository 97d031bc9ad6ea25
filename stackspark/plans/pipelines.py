"""Reusable chains of operators over the landed tables (all stacks at once, keyed by stack_id).

Each function takes DataFrames and returns a DataFrame; nothing is collected.
Single-stack jobs filter by ``stack_id`` first so the filter reaches the scans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stackspark.operators import coords as C
from stackspark.operators import knn as K
from stackspark.operators import merge as M
from stackspark.operators import ncc as N
from stackspark.operators import pairs as P
from stackspark.operators import pixels as X
from stackspark.operators import validate as V
from stackspark.operators.common import materialize


def stack_images(images: DataFrame, stacks: DataFrame, stack_id: int | None = None) -> DataFrame:
    """Current valid images, optionally of one stack."""
    if stack_id is not None:
        images = images.where(F.col("stack_id") == F.lit(stack_id))
    return V.current_images(images, stacks)


def kept_images(images: DataFrame, stacks: DataFrame) -> DataFrame:
    """Current valid images, written once for a job that reads them several times; they are compressed while they are shuffled and sorted."""
    current = V.current_images(images.drop("path", "ingested_at"), stacks, packed=True)
    return materialize(X.unpack(current.select("stack_id", "slice_index", "width", "height", "pixels")))


def prepared_for_similarity(current: DataFrame, level: int = 0, zero_to_nan: bool = True) -> DataFrame:
    """Zeros to NaN, then 2^level block means: the pixel preparation of the similarity workload."""
    out = current.select("stack_id", "slice_index", "width", "height", "pixels")
    if zero_to_nan:
        out = X.replace_value(out, 0.0, float("nan"))
    if level > 0:
        out = X.downsample(out, level)
    return out


def ncc_scores(
    current: DataFrame, band: int, level: int = 0, zero_to_nan: bool = True, mask: str = "b",
    tile_len: int = N.CHUNK,
) -> DataFrame:
    """(stack_id, i, j, n, ncc) per stack for the in-band pairs of present slices."""
    prepared = prepared_for_similarity(current, level, zero_to_nan)
    scores = N.pairwise_ncc(prepared, band, keys=["stack_id"], index="slice_index", mask=mask, tile_len=tile_len)
    return scores.select("stack_id", F.col("i").cast("int"), F.col("j").cast("int"), "n", "ncc")


def next_slice_scores(current: DataFrame) -> DataFrame:
    """NCC of each slice with the next present slice of its stack (no replacement, no downsampling).

    Present slices are ranked 0..m-1 per stack; a band of 2 over ranks pairs each
    slice with its successor.
    """
    ranks = P.dense_rank_ids(current.select("stack_id", "slice_index"), ["stack_id"], "slice_index")
    ranked = current.select("stack_id", "slice_index", "pixels").join(ranks, ["stack_id", "slice_index"])
    scores = N.pairwise_ncc(ranked.select("stack_id", "rank", "pixels"), 2, keys=["stack_id"], index="rank")
    back = ranks.select("stack_id", F.col("rank").alias("_r"), F.col("slice_index").alias("_s"))
    a = back.withColumnRenamed("_r", "i").withColumnRenamed("_s", "slice_index")
    b = back.withColumnRenamed("_r", "j").withColumnRenamed("_s", "next_slice")
    out = scores.join(a, ["stack_id", "i"]).join(b, ["stack_id", "j"])
    return out.select(
        "stack_id",
        "slice_index",
        "next_slice",
        (F.col("next_slice") - F.col("slice_index")).cast("int").alias("gap"),
        "n",
        "ncc",
    )


def coordinates(lines: DataFrame) -> DataFrame:
    """Parsed coordinate per (stack_id, slice_index), latest line winning."""
    coords, _ = C.ingest_transforms(lines)
    return coords


def affine_coordinates(lines: DataFrame, stacks: DataFrame) -> DataFrame:
    return C.affine(coordinates(lines), stacks).select("stack_id", "slice_index", "coord")


def grid_of(section_coords: DataFrame) -> DataFrame:
    return C.target_grid(C.bounds(section_coords))


def neighbors(section_coords: DataFrame, k: int, k_by_stack: DataFrame | None = None) -> DataFrame:
    """k-NN rows (stack_id, target_id, rank, slice_index, distance) over each stack's target grid.

    With ``k_by_stack`` (stack_id, k), ``k`` is the largest k and each stack keeps its own first k.
    """
    nb = K.knn_1d(section_coords, grid_of(section_coords), k, keys=["stack_id"], source_id="slice_index")
    if k_by_stack is None:
        return nb
    limits = k_by_stack.select("stack_id", F.col("k").alias("_k"))
    return nb.join(limits, "stack_id").where(F.col("rank") <= F.col("_k")).drop("_k")


def weights(section_coords: DataFrame, k: int, sigma: float = 0.5, k_by_stack: DataFrame | None = None) -> DataFrame:
    return M.render_weights(neighbors(section_coords, k, k_by_stack), sigma)


def render_sources(
    current: DataFrame, lines: DataFrame | None, stacks: DataFrame, scans: float | None = None,
    coords: DataFrame | None = None,
) -> DataFrame:
    """Section coordinates of the render sources: current images that have a coordinate.

    Coordinates come from parsing ``lines``, or ready-parsed ``coords`` (stack_id,
    slice_index, coord).  The origin is the coordinate of the lowest source slice;
    the scale is ``scans`` or the stack's ``scans_per_section``.
    """
    if coords is None:
        coords = coordinates(lines)
    present = coords.join(current.select("stack_id", "slice_index"), ["stack_id", "slice_index"], "left_semi")
    return C.affine(present, stacks, scans).select("stack_id", "slice_index", "coord")


def render(
    current: DataFrame,
    lines: DataFrame,
    stacks: DataFrame,
    k: int,
    scans: float | None = None,
    sigma: float = 0.5,
    k_by_stack: DataFrame | None = None,
    coords: DataFrame | None = None,
) -> DataFrame:
    """(stack_id, target_id, width, height, pixels): the k nearest sources merged into each target.

    Partitions hold neighbouring targets of few stacks, so the result can be written by stack as it is.
    """
    current = materialize(X.pack(current.select("stack_id", "slice_index", "pixels")))
    sources = materialize(render_sources(current, lines, stacks, scans, coords))
    w = materialize(weights(sources, k, sigma, k_by_stack))
    sized = w.join(stacks.select("stack_id", "width", "height"), "stack_id")
    runs = M.target_runs(sized, F.col("width").cast("long") * F.col("height"), keys=["stack_id", "width", "height"])
    rows = M.lookup_join(current, runs, keys=["stack_id"], strict=False)
    return M.weighted_merge(rows, keys=["stack_id", "target_id", "width", "height"])
