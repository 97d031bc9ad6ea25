"""Quality reports over stacks: inventories, duplicates, outliers, score summaries, coverage.

All are aggregations over light projections (ids, keys, scores); pixel arrays
only enter where the report is about pixels, and then as digests.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stackspark.operators import pairs as P
from stackspark.operators import validate as V
from stackspark.operators.pictures import picture_digests

PIECE = 1 << 19  # pairs of which the best are found at once


def exact_duplicates(images: DataFrame) -> DataFrame:
    """Groups of two or more distinct image ids with equal width, height and pixel arrays.

    Pictures are told apart by a 128-bit cryptographic digest of their sides and all pixels, taken next to
    the scan, so no pixel is shuffled.
    """
    groups = picture_digests(images).groupBy("picture").agg(
        F.min("image_id").alias("first_id"),
        F.count(F.lit(1)).alias("n"),
        F.array_sort(F.collect_list("image_id")).alias("image_ids"),
    )
    return groups.where(F.col("n") >= 2).select("first_id", "n", "image_ids")


def stack_inventory(images: DataFrame, stacks: DataFrame) -> DataFrame:
    """Per stack: rows, distinct images, bad ids, present slices, slice range, gaps and re-acquired slices."""
    checked = V.with_reason(images, stacks).select("image_id", "stack_id", "slice_index", "reason")
    per_id = checked.groupBy("stack_id", "image_id").agg(
        F.count(F.lit(1)).alias("_rows"), F.max(F.col("reason").isNotNull().cast("int")).alias("_bad")
    )
    by_id = per_id.groupBy("stack_id").agg(
        F.sum("_rows").alias("rows"), F.count(F.lit(1)).alias("distinct_images"), F.sum("_bad").alias("bad")
    )
    good = checked.where(F.col("reason").isNull()).select("stack_id", "slice_index", "image_id").distinct()
    per_slice = good.groupBy("stack_id", "slice_index").agg(F.count(F.lit(1)).alias("_versions"))
    by_slice = per_slice.groupBy("stack_id").agg(
        F.count(F.lit(1)).alias("slices"),
        F.min("slice_index").alias("min_slice"),
        F.max("slice_index").alias("max_slice"),
        F.sum((F.col("_versions") >= 2).cast("long")).alias("reacquired"),
    )
    out = stacks.select("stack_id").join(by_id, "stack_id", "left").join(by_slice, "stack_id", "left")
    slices = F.coalesce(F.col("slices"), F.lit(0))
    return out.select(
        "stack_id",
        F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"),
        F.coalesce(F.col("distinct_images"), F.lit(0)).cast("long").alias("distinct_images"),
        F.coalesce(F.col("bad"), F.lit(0)).cast("long").alias("bad"),
        slices.cast("long").alias("slices"),
        "min_slice",
        "max_slice",
        F.coalesce(F.col("max_slice") - F.col("min_slice") + 1 - slices, F.lit(0)).cast("long").alias("gaps"),
        F.coalesce(F.col("reacquired"), F.lit(0)).cast("long").alias("reacquired"),
    )


def approx_slice_counts(images: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per stack an estimate of distinct slice indexes (HyperLogLog++, mergeable partial sketches)."""
    return images.groupBy("stack_id").agg(F.approx_count_distinct("slice_index", rsd).cast("long").alias("slices"))


def approx_quantiles(coords: DataFrame, qs: list[float], error: float) -> DataFrame:
    """Per stack and q an approximate quantile of ``coord`` with rank error at most ``error * n``."""
    accuracy = max(1, int(round(1.0 / error)))
    per_stack = coords.groupBy("stack_id").agg(F.percentile_approx("coord", qs, accuracy).alias("_v"))
    qarr = F.array(*[F.lit(float(q)) for q in qs])
    zipped = per_stack.select("stack_id", F.explode(F.arrays_zip(qarr.alias("q"), F.col("_v").alias("value"))).alias("_z"))
    return zipped.select("stack_id", F.col("_z.q").alias("q"), F.col("_z.value").alias("value"))


def pair_counts(ids: DataFrame, band: int) -> DataFrame:
    """Per stack: present slices, in-band pairs among them and all pairs n(n-1)/2."""
    pairs = P.band_pairs(ids, band).groupBy("stack_id").agg(F.count(F.lit(1)).alias("n_pairs"))
    n = ids.select("stack_id", "slice_index").distinct().groupBy("stack_id").agg(F.count(F.lit(1)).alias("n_images"))
    out = n.join(pairs, "stack_id", "left")
    return out.select(
        "stack_id",
        "n_images",
        F.coalesce(F.col("n_pairs"), F.lit(0)).cast("long").alias("n_pairs"),
        F.expr("n_images * (n_images - 1) div 2").alias("n_all"),
    )


def slice_outliers(profile: DataFrame, threshold: float) -> DataFrame:
    """Slices whose NCC to both the previous and the next present slice is non-NULL and below ``threshold``."""
    prev = profile.select(
        "stack_id", F.col("next_slice").alias("slice_index"), F.col("ncc").alias("ncc_prev")
    )
    nxt = profile.select("stack_id", "slice_index", F.col("ncc").alias("ncc_next"))
    both = prev.join(nxt, ["stack_id", "slice_index"])
    return both.where(
        F.col("ncc_prev").isNotNull() & F.col("ncc_next").isNotNull()
        & (F.col("ncc_prev") < threshold) & (F.col("ncc_next") < threshold)
    ).select("stack_id", "slice_index", "ncc_prev", "ncc_next")


def _best_of_pieces(scores: DataFrame, k: int) -> DataFrame:
    """(stack_id, slice_index, other_slice, ncc) of both slices of each pair, without those that ``k`` others near them in the table surpass.

    This leaves few rows to sort, as the pairs of a slice mostly stand together.
    """

    def best(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        stack, i, j, ncc = (np.concatenate([b.column(c).to_numpy() for b in held]) for c in range(4))
        stack, here, other, ncc = np.tile(stack, 2), np.concatenate([i, j]), np.concatenate([j, i]), np.tile(ncc, 2)
        order = np.lexsort((other, np.where(np.isnan(ncc), -np.inf, -ncc), here, stack))  # Spark holds NaN to be the largest, too
        stack, here, other, ncc = (c[order] for c in (stack, here, other, ncc))
        starts = np.concatenate([[True], (here[1:] != here[:-1]) | (stack[1:] != stack[:-1])])
        at = np.arange(len(here))
        kept = at - np.maximum.accumulate(np.where(starts, at, 0)) < k
        return pa.RecordBatch.from_arrays([pa.array(c[kept]) for c in (stack, here, other, ncc)], names=["stack_id", "slice_index", "other_slice", "ncc"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, number = [], 0
        for batch in batches:
            held.append(batch)
            number += batch.num_rows
            if number >= PIECE:
                yield best(held)
                held, number = [], 0
        if number:
            yield best(held)

    types = dict(scores.dtypes)
    rows = scores.select("stack_id", "i", "j", "ncc")
    return rows.mapInArrow(run, f"stack_id {types['stack_id']}, slice_index {types['i']}, other_slice {types['j']}, ncc {types['ncc']}")


def best_matches(scores: DataFrame, k: int) -> DataFrame:
    """Per (stack, slice) the k other slices with highest non-NULL NCC, ties by lower slice index."""
    w = Window.partitionBy("stack_id", "slice_index").orderBy(F.col("ncc").desc(), F.col("other_slice").asc())
    near = _best_of_pieces(scores.where(F.col("ncc").isNotNull()), k)
    ranked = near.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("stack_id", "slice_index", F.col("rank").cast("int"), "other_slice", "ncc")


def similarity_decay(scores: DataFrame) -> DataFrame:
    """Per stack and offset j - i: count, mean and minimum of the non-NULL NCC values."""
    valid = scores.where(F.col("ncc").isNotNull()).withColumn("offset", (F.col("j") - F.col("i")).cast("int"))
    return valid.groupBy("stack_id", "offset").agg(
        F.count(F.lit(1)).alias("pairs"), F.avg("ncc").alias("mean_ncc"), F.min("ncc").alias("min_ncc")
    )


def similarity_report(current: DataFrame, scores: DataFrame, profile: DataFrame, band: int) -> DataFrame:
    """Per stack: present slices, in-band pairs, pairs with NULL NCC and mean NCC to the next slice."""
    slices = current.groupBy("stack_id").agg(F.countDistinct("slice_index").alias("slices"))
    per_pairs = scores.groupBy("stack_id").agg(
        F.count(F.lit(1)).alias("pairs"), F.sum(F.col("ncc").isNull().cast("long")).alias("null_scores")
    )
    nxt = profile.groupBy("stack_id").agg(F.avg("ncc").alias("mean_next"))
    out = slices.join(per_pairs, "stack_id", "left").join(nxt, "stack_id", "left")
    return out.select(
        "stack_id",
        "slices",
        F.coalesce(F.col("pairs"), F.lit(0)).cast("long").alias("pairs"),
        F.coalesce(F.col("null_scores"), F.lit(0)).cast("long").alias("null_scores"),
        "mean_next",
    )


def render_coverage(grid: DataFrame, neighbors: DataFrame, rows: DataFrame) -> DataFrame:
    """Per (stack, target): rows feeding it, their weight sum, and the nearest k-NN distance."""
    feed = rows.groupBy("stack_id", "target_id").agg(
        F.count(F.lit(1)).alias("sources"), F.sum("weight").alias("weight_sum")
    )
    near = neighbors.groupBy("stack_id", "target_id").agg(F.min("distance").alias("nearest"))
    out = grid.select("stack_id", "target_id").join(feed, ["stack_id", "target_id"], "left").join(
        near, ["stack_id", "target_id"], "left"
    )
    return out.select(
        "stack_id",
        "target_id",
        F.coalesce(F.col("sources"), F.lit(0)).cast("long").alias("sources"),
        F.coalesce(F.col("weight_sum"), F.lit(0.0)).alias("weight_sum"),
        "nearest",
    )
