"""Physical plan checks: no all-pairs joins, and id-only work never reads pixel arrays."""

from __future__ import annotations

import os

from stackspark.operators import knn as K
from stackspark.operators import ncc as N
from stackspark.operators import pairs as P
from stackspark.plans import queries as Q


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin")


def test_band_pairs_use_an_equi_join(spark):
    ids = spark.range(0, 50).selectExpr("1L AS stack_id", "CAST(id AS INT) AS slice_index")
    plan = _plan(P.band_pairs(ids, 7))
    assert not any(f in plan for f in FORBIDDEN)


def test_ncc_and_knn_have_no_nested_loop(spark):
    imgs = spark.range(0, 20).selectExpr("1L AS stack_id", "CAST(id AS INT) AS slice_index", "array(1f, 2f, CAST(id AS FLOAT)) AS pixels")
    assert not any(f in _plan(N.pairwise_ncc(imgs, 5)) for f in FORBIDDEN)
    src = spark.range(0, 20).selectExpr("1L AS stack_id", "id AS slice_index", "CAST(id AS DOUBLE) / 3 AS coord")
    tgt = spark.range(0, 7).selectExpr("1L AS stack_id", "id AS target_id", "CAST(id AS DOUBLE) AS position")
    assert not any(f in _plan(K.knn_1d(src, tgt, 3)) for f in FORBIDDEN)


def test_scoring_shuffles_images_but_no_pairs(spark):
    imgs = spark.range(0, 20).selectExpr("1L AS stack_id", "CAST(id AS INT) AS slice_index", "array(1f, 2f, CAST(id AS FLOAT)) AS pixels")
    assert _plan(N.pairwise_ncc(imgs, 5)).count("Exchange") == 1


def test_id_only_queries_do_not_read_pixels(spark, small_tables):
    # Queries that need no validity rule on pixels must prune the pixel column at the scan.
    for query in (Q.integer_sum, Q.pair_selection_counts, Q.approx_slice_counts, Q.coord_bounds):
        plan = _plan(query(spark, small_tables))
        scans = [line for line in plan.splitlines() if "FileScan" in line or "ReadSchema" in line]
        assert scans and all("pixels" not in line for line in scans), query.__name__


def test_pairs_leave_pixels_behind_before_the_join(spark, small_tables):
    plan = _plan(Q.pairs_in_range(spark, small_tables))
    joins = [ln for ln in plan.splitlines() if "Join" in ln]
    assert joins and all("pixels" not in ln for ln in joins)


def test_equal_images_are_found_without_moving_pixels(spark, small_tables):
    plan = _plan(Q.exact_duplicate_images(spark, small_tables))
    grouped = [ln for ln in plan.splitlines() if "Aggregate" in ln or "Join" in ln]
    assert grouped and all("pixels" not in ln and "_px" not in ln for ln in grouped)


def test_stack_filter_reaches_the_image_scan(spark, small_tables):
    plan = _plan(Q.pairs_in_range(spark, small_tables))
    image_scans = [ln for ln in plan.splitlines() if "images.parquet" in ln or ("FileScan" in ln and "stack_id" in ln)]
    assert any("PushedFilters" in ln and "stack_id" in ln for ln in image_scans) or "PushedFilters: [IsNotNull(stack_id), EqualTo(stack_id" in plan
    assert os.path.isdir(small_tables)


def test_knn_buckets_stay_balanced_with_outliers_and_ties(spark):
    from pyspark.sql import functions as F

    # 2,000 points sharing one coordinate, 2,000 spread out and one far outlier, all in one stack
    pts = spark.range(0, 4001).select(
        F.lit(1).cast("long").alias("stack_id"),
        F.col("id").alias("_id"),
        F.when(F.col("id") < 2000, F.lit(5.0))
        .when(F.col("id") < 4000, F.col("id").cast("double"))
        .otherwise(F.lit(1e12))
        .alias("_x"),
        F.lit(1).alias("_kind"),
    )
    sizes = [r["count"] for r in K._range_buckets(pts, ["stack_id"]).groupBy("_b").count().collect()]
    assert sum(sizes) == 4001
    assert max(sizes) < 4001 / 4
