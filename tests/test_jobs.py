"""Job-level behaviour: request runs and their log, source selection by manifest and slice range, reports beside results."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from stackspark.operators import quality as Q
from stackspark.plans import jobs as J
from stackspark.plans import queries
from stackspark.session import new_output_dir
from stackspark.sources import catalogs as CAT
from stackspark.sources import sinks as S
from stackspark.sources import tables as TB


def test_request_rerun_skips_done_requests(spark, small_tables):
    args = (
        TB.read_job_requests(spark, small_tables),
        TB.read_stacks(spark, small_tables),
        TB.read_images(spark, small_tables),
        TB.read_manifests(spark, small_tables),
        TB.read_transform_lines(spark, small_tables),
    )
    out = new_output_dir(spark, "requests-test")
    first = sorted(tuple(r) for r in J.run_requests(*args, out).collect())
    n_requests = args[0].count()
    assert len(first) == n_requests
    assert {r[2] for r in first} <= {"done", "rejected"}
    assert all(r[3] == 0 for r in first if r[2] == "rejected")
    second = sorted(tuple(r) for r in J.run_requests(*args, out).collect())
    assert second == first
    assert spark.read.parquet(f"{out}/log/run-0001").count() == 0


@pytest.fixture(scope="module")
def stack(spark):
    """Made-up stack of four 1 x 1 images, one per unit of length; the latest manifest leaves out slice 2, and slice 3 is brighter than 8 bits allow."""
    stacks = spark.createDataFrame(
        [(1, 1, 1, 8, 1, "s%d")], "stack_id long, width int, height int, bit_depth int, scans_per_section int, name_pattern string")
    images = spark.createDataFrame(
        [(10 + i, 1, i, f"s{i}", 1, 1, [v], None) for i, v in enumerate([10.0, 20.0, 30.0, 300.0])],
        "image_id long, stack_id long, slice_index int, path string, width int, height int, pixels array<float>, acquired_at timestamp")
    lines = spark.createDataFrame(
        [(i, 1, i, f"{i}.0,x", None) for i in range(4)], "line_id long, stack_id long, slice_index int, line string, loaded_at timestamp")
    manifests = spark.createDataFrame(
        [(1, 1, "s2", "2026-01-01"), (2, 1, "s0 s1\ns3 s9", "2026-01-02")], "manifest_id long, stack_id long, body string, uploaded_at string")
    return stacks, images, lines, manifests


def test_downsampling_keeps_bright_images_and_follows_the_manifest(spark, stack):
    stacks, images, _, manifests = stack

    def run(**chosen):
        rows, count = J.downsample_stack_job(images, stacks, 1, 1, 4, 0, "o%d", new_output_dir(spark, "small"), **chosen)
        found = {r.slice_index: list(r.data) for r in rows.collect()}
        assert count == len(found)
        return found

    assert run() == {1: [20], 2: [30], 3: [255]}
    assert run(manifests=manifests) == {1: [20], 3: [255]}


def test_rendering_takes_slices_of_a_range_or_manifest(spark, stack):
    stacks, images, lines, manifests = stack

    def run(**chosen):
        rows, _ = J.render_stack_job(images, lines, stacks, 1, 1, None, "o%d", new_output_dir(spark, "render"), **chosen)
        return {r.target_id: r.pixels for r in rows.collect()}

    assert run() == {0: [10.0], 1: [20.0], 2: [30.0]}
    assert run(lo=1, hi=3) == {0: [20.0], 1: [30.0]}
    assert run(manifests=manifests) == {0: [10.0], 1: [20.0]}


def test_requests_from_a_manifest_take_only_its_images(spark, stack):
    stacks, images, lines, manifests = stack
    requests = spark.createDataFrame(
        [(1, 1, "downsample", None, 0, None, None, True), (2, 1, "downsample", None, 0, None, None, False),
         (3, 1, "render", None, None, 1, None, True), (4, 1, "render", None, None, 1, None, False)],
        "request_id long, stack_id long, job string, range_len int, level int, k int, scans_per_section int, from_manifest boolean")
    log = J.run_requests(requests, stacks, images, manifests, lines, new_output_dir(spark, "requests"))
    assert {r.request_id: r.rows_written for r in log.collect()} == {1: 3, 2: 4, 3: 2, 4: 3}


def test_catalog_entries_without_an_image_are_reported(spark, stack):
    _, images, _, manifests = stack
    tokens = CAT.manifest_tokens(CAT.latest_manifests(manifests))
    out = new_output_dir(spark, "load")
    found = J.load_catalog(tokens.select(F.col("position").alias("image_id"), F.col("name").alias("path")), images, out)
    assert {r.image_id: r.pixels for r in found.collect()} == {0: [10.0], 1: [20.0], 2: [300.0]}
    assert [tuple(r) for r in spark.read.parquet(f"{out}/missing").collect()] == [(3, "s9")]


def test_partitioned_writes_do_not_make_a_file_for_each_task_and_folder(spark, tmp_path):
    rows = spark.range(0, 400, 1, 8).select((F.col("id") % 5).alias("stack_id"), "id")
    S.write_table(rows, str(tmp_path / "t"), partition_by=["stack_id"])
    files = [f for _, _, names in os.walk(tmp_path) for f in names if f.endswith(".parquet")]
    assert len(files) == 5 and spark.read.parquet(str(tmp_path / "t")).count() == 400


def test_counts_of_all_pairs_are_exact(spark):
    ids = spark.createDataFrame([(1, 0), (1, 1), (1, 5), (2, 0)], "stack_id long, slice_index int")
    assert {r.stack_id: (r.n_images, r.n_pairs, r.n_all) for r in Q.pair_counts(ids, 3).collect()} == {1: (3, 1, 3), 2: (1, 0, 0)}


def test_merging_a_batch_never_gathers_a_stack_in_one_task(spark, monkeypatch):
    plans, write = [], J.materialize
    monkeypatch.setattr(J, "materialize", lambda df: plans.append(df._jdf.queryExecution().executedPlan().toString()) or write(df))
    rows = spark.range(3).selectExpr("CAST(id AS INT) AS slice_index", "1D AS coord", "id AS line_id", "timestamp_seconds(id) AS loaded_at", "id DIV 3 AS stack_id")
    rows = rows.select(*J.COORD_STORE_COLUMNS)
    table = new_output_dir(spark, "merged")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        J.merge_coords(table, rows)
        assert J.merge_coords(table, rows).count() == 3
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "BroadcastHashJoin" in plans[1] and "SortMergeJoin" not in plans[1]
