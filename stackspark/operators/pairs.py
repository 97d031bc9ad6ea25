"""Pair selection inside an index band without a cartesian product.

A pair is (i, j) with i < j and j - i < R (strict band).  Spark would plan the
band predicate alone as a nested-loop join, so ids are bucketed: with bucket
width B, an id j can only pair with ids of buckets ``j div B - d`` for
``d = 0..D`` where ``D = (R - 2) div B + 1``.  Each right row is copied to those
D + 1 buckets, the join is an equi-join on (group, bucket) and the band predicate
is the residual filter.  Every pair meets in exactly one bucket: that of i.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Largest bucket width: bounds the candidate rows one join key can produce.
MAX_BUCKET = 1024


def bucket_width(band: int, block: int | None = None) -> int:
    """Bucket width for a band of range ``band`` (>= 2)."""
    return max(1, block if block else min(band - 1, MAX_BUCKET))


def reach(band: int, width: int) -> int:
    """How many buckets below its own a row of the right side must be copied to."""
    return (band - 2) // width + 1


def band_pairs(
    ids: DataFrame,
    band: int,
    keys: Sequence[str] = ("stack_id",),
    index: str = "slice_index",
    block: int | None = None,
) -> DataFrame:
    """All (keys..., i, j) with i < j, j - i < band among the distinct ``index`` values per key group."""
    keys = list(keys)
    base = ids.select(*keys, F.col(index).alias("i")).distinct()
    if band <= 1:
        return base.select(*keys, "i", F.col("i").alias("j")).where(F.lit(False))
    width = bucket_width(band, block)
    depth = reach(band, width)
    bucket = F.floor(F.col("i") / F.lit(width)).cast("long")
    left = base.withColumn("_bucket", bucket)
    right = (
        base.withColumn("_d", F.explode(F.sequence(F.lit(0), F.lit(depth))))
        .withColumn("_bucket", bucket - F.col("_d"))
        .select(*keys, F.col("i").alias("j"), "_bucket")
    )
    joined = left.join(right, [*keys, "_bucket"], "inner")
    return joined.where((F.col("j") > F.col("i")) & (F.col("j") - F.col("i") < F.lit(band))).select(*keys, "i", "j")


def mirrored(pairs: DataFrame) -> DataFrame:
    """The same pairs written the other way round: (i, j) becomes (j, i)."""
    other = [c for c in pairs.columns if c not in ("i", "j")]
    return pairs.select(*other, F.col("j").alias("i"), F.col("i").alias("j"))


def dense_rank_ids(ids: DataFrame, keys: Sequence[str], index: str) -> DataFrame:
    """Renumber the distinct ``index`` values of each key group 0..n-1 in ascending order.

    Ranks come from per-bucket counts and a running total over the small table of
    buckets, so no window runs over a whole group of data on one task.
    """
    keys = list(keys)
    distinct = ids.select(*keys, F.col(index).alias("_v")).distinct()
    width = 4096
    bucketed = distinct.withColumn("_bk", F.floor(F.col("_v") / F.lit(width)).cast("long"))
    counts = bucketed.groupBy(*keys, "_bk").agg(F.count(F.lit(1)).alias("_cnt"))
    running = Window.partitionBy(*keys).orderBy("_bk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_off", F.coalesce(F.sum("_cnt").over(running), F.lit(0)))
    in_bucket = Window.partitionBy(*keys, "_bk").orderBy("_v")
    ranked = bucketed.join(offsets.select(*keys, "_bk", "_off"), [*keys, "_bk"]).withColumn(
        "rank", (F.col("_off") + F.row_number().over(in_bucket) - 1).cast("long")
    )
    return ranked.select(*keys, F.col("_v").alias(index), "rank")


def neighbor_lists(n_ids: DataFrame, band: int) -> DataFrame:
    """Per index i in 0..n-1 the ascending list [i+1 .. min(i+band-1, n-1)] (empty at the end or band <= 1).

    ``n_ids`` has one row per index ``i``; the column ``n`` carries the index count.
    """
    hi = F.least(F.col("i") + F.lit(band - 1), F.col("n") - 1)
    return n_ids.select(
        "i",
        F.when(hi >= F.col("i") + 1, F.sequence(F.col("i") + 1, hi))
        .otherwise(F.array().cast(T.ArrayType(T.LongType())))
        .alias("neighbors"),
    )


def count_band_pairs(n: F.Column, band: int) -> F.Column:
    """Closed form of the number of pairs (i < j, j - i < band) among indexes 0..n-1."""
    r = F.least(F.greatest(F.lit(band) - 1, F.lit(0)), F.greatest(n - 1, F.lit(0))).cast("long")
    return r * n - F.shiftright(r * (r + 1), 1)
