"""Exact k-nearest-neighbour join on a line, as a distributed rank join.

Sources are points (key, id, coord); targets are points (key, target_id,
position).  Per target the answer is the first k sources ordered by
(|coord - position|, id).  Those always lie within k places either side of the
target's insertion point, provided the two sides are ranked right:

* right side (coord >= position), ranked by (coord asc, id asc): the first k;
* left side (coord < position), ranked by (coord desc, id asc): the first k.

So each target needs the number p of sources below it; then its 2k candidates
are the ranks ``p .. p+k-1`` in the first order and ``n-p .. n-p+k-1`` in the
second.  Ranks and p come from one sort of sources and targets together inside
range buckets plus running totals over the small table of bucket counts;
candidates are fetched by an equi-join on rank.  Buckets are contiguous ranges of
the sorted points chosen by sampling, so no window spans a whole stack, however
skewed or tied the coordinates are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stackspark.operators.common import materialize

# Range buckets per shuffle partition of the session when ranking points.
BUCKETS_PER_PARTITION = 4


def _range_buckets(points: DataFrame, keys: list[str]) -> DataFrame:
    """Points with ``_b``: the index of a contiguous range of the order (keys, _x, _kind, _id).

    ``repartitionByRange`` samples the data to choose split points, so buckets hold
    about equal numbers of points whatever the coordinate distribution: an outlier
    coordinate or a value shared by a large share of all points (the order
    continues on ``_id`` inside a tie) never lands one whole stack in one task.
    The partition id of a range partition is its rank among the ranges.
    """
    spark = points.sparkSession
    n = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")) * BUCKETS_PER_PARTITION)
    ranged = points.repartitionByRange(n, *keys, "_x", "_kind", "_id")
    return ranged.withColumn("_b", F.spark_partition_id().cast("long"))


def knn_1d(
    sources: DataFrame,
    targets: DataFrame,
    k: int,
    keys: Sequence[str] = ("stack_id",),
    source_id: str = "slice_index",
) -> DataFrame:
    """(keys..., target_id, rank, source_id, distance): the min(k, n) nearest sources of every target.

    ``sources``: keys, ``source_id``, ``coord``; ``targets``: keys, ``target_id``, ``position``.
    Nearness follows coordinate order on each side of a target, which is exact
    distance order; equal distances are ranked by id.  Distances are reported in
    double precision: two distinct coordinates closer to each other than the
    rounding of their distance to a target (below about 1e-16 of that distance)
    count as the nearer one first, even if the rounded distances are equal.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    keys = list(keys)

    # A point without a usable coordinate can be neither a neighbour nor a target.
    src = sources.select(
        *keys, F.col(source_id).cast("long").alias("_id"), F.col("coord").cast("double").alias("_x")
    ).where(F.col("_x").isNotNull() & ~F.isnan("_x"))
    tgt = targets.select(
        *keys, F.col("target_id").cast("long").alias("_id"), F.col("position").cast("double").alias("_x")
    ).where(F.col("_x").isNotNull() & ~F.isnan("_x"))
    # _kind orders targets before sources at an equal coordinate, so p counts sources strictly below.
    # Several branches read the buckets.  Their bounds come from a sample, so they are written once.
    points = materialize(_range_buckets(src.withColumn("_kind", F.lit(1)).unionByName(tgt.withColumn("_kind", F.lit(0))), keys))
    is_src = (F.col("_kind") == 1).cast("long")
    per_bucket = points.groupBy(*keys, "_b").agg(F.sum(is_src).alias("_cnt"))
    before = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    totals = Window.partitionBy(*keys)
    offsets = per_bucket.select(
        *keys,
        "_b",
        F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_off"),
        F.sum("_cnt").over(totals).alias("_n"),
    )
    ranked_in = points.join(offsets, [*keys, "_b"])
    asc = Window.partitionBy(*keys, "_b").orderBy("_x", "_kind", "_id").rowsBetween(Window.unboundedPreceding, 0)
    ranked = ranked_in.withColumn("_below", F.col("_off") + F.sum(is_src).over(asc) - is_src)
    # Left-side rank (coord desc, id asc) = n - lo - size + (below - lo), where lo and size
    # describe the run of sources sharing the coordinate.  A run may span buckets, so
    # it is summarised per bucket first and then per coordinate (small tables only).
    src_rows = ranked.where(F.col("_kind") == 1)
    per_bucket_x = src_rows.groupBy(*keys, "_b", "_x").agg(
        F.min("_below").alias("_lo_b"), F.count(F.lit(1)).alias("_size_b")
    )
    per_x = per_bucket_x.groupBy(*keys, "_x").agg(F.min("_lo_b").alias("_lo"), F.sum("_size_b").alias("_size"))
    runs = per_bucket_x.join(per_x, [*keys, "_x"]).select(*keys, "_b", "_x", "_lo", "_size")
    sources_ranked = src_rows.join(runs, [*keys, "_b", "_x"]).select(
        *keys,
        F.col("_id").alias("_sid"),
        F.col("_x").alias("_sx"),
        F.col("_below").alias("_r1"),
        (F.col("_n") - F.col("_lo") - F.col("_size") + F.col("_below") - F.col("_lo")).alias("_r2"),
    )
    tg = ranked.where(F.col("_kind") == 0).select(
        *keys, F.col("_id").alias("target_id"), F.col("_x").alias("_tx"), F.col("_below").alias("_p"), "_n"
    )
    right = tg.withColumn("_r1", F.explode(F.sequence(F.col("_p"), F.col("_p") + (k - 1)))).where(
        F.col("_r1") < F.col("_n")
    )
    left_start = F.col("_n") - F.col("_p")
    left = tg.withColumn("_r2", F.explode(F.sequence(left_start, left_start + (k - 1)))).where(
        F.col("_r2") < F.col("_n")
    )
    cand = right.join(sources_ranked.drop("_r2"), [*keys, "_r1"]).drop("_r1").unionByName(
        left.join(sources_ranked.drop("_r1"), [*keys, "_r2"]).drop("_r2")
    )
    cand = cand.withColumn("distance", F.abs(F.col("_sx") - F.col("_tx")))
    order = Window.partitionBy(*keys, "target_id").orderBy("distance", "_sid")
    chosen = cand.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return chosen.select(*keys, "target_id", F.col("rank").cast("int"), F.col("_sid").alias(source_id), "distance")


def gauss_weight(distance: F.Column, sigma: float = 0.5) -> F.Column:
    """exp(-d^2 / (2 sigma^2)): 1 at distance 0, symmetric, never above 1."""
    return F.exp(F.lit(-1.0 / (2.0 * sigma * sigma)) * distance * distance)
