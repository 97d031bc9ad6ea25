"""Hand-worked cases for the operators on small rows built here, odd rows included."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stackspark.operators import coords as C
from stackspark.operators import knn as K
from stackspark.operators import merge as M
from stackspark.operators import ncc as N
from stackspark.operators import pairs as P
from stackspark.operators import pixels as X
from stackspark.operators import tiles as TL
from stackspark.operators import validate as V
from stackspark.plans import jobs
from stackspark.plans import pipelines as PL
from stackspark.sources import catalogs as CAT

IMG = T.StructType(
    [
        T.StructField("stack_id", T.LongType()),
        T.StructField("slice_index", T.IntegerType()),
        T.StructField("pixels", T.ArrayType(T.FloatType())),
    ]
)


def _ids(spark, n, stack=1):
    return spark.createDataFrame([(stack, i) for i in range(n)], "stack_id long, slice_index int")


def _pairs(df):
    return sorted((r["i"], r["j"]) for r in df.collect())


def test_band_pairs_small_band(spark):
    got = _pairs(P.band_pairs(_ids(spark, 5), 3, block=2))
    assert got == [(0, 1), (0, 2), (1, 2), (1, 3), (2, 3), (2, 4), (3, 4)]


def test_band_pairs_edges(spark):
    assert _pairs(P.band_pairs(_ids(spark, 5), 1)) == []
    assert len(_pairs(P.band_pairs(_ids(spark, 5), 5))) == 10


def test_band_pairs_skip_gaps_and_repeats(spark):
    # slice 2 never arrived and slice 3 was delivered twice
    ids = spark.createDataFrame([(1, 0), (1, 1), (1, 3), (1, 3), (1, 4), (2, 0), (2, 1)], "stack_id long, slice_index int")
    got = sorted((r["stack_id"], r["i"], r["j"]) for r in P.band_pairs(ids, 3, block=1).collect())
    assert got == [(1, 0, 1), (1, 1, 3), (1, 3, 4), (2, 0, 1)]


def test_mirrored_pairs(spark):
    got = _pairs(P.mirrored(P.band_pairs(_ids(spark, 3), 2)))
    assert got == [(1, 0), (2, 1)]


def _ncc_rows(spark, images, band=2, mask="b", tile_len=65536):
    df = spark.createDataFrame(images, IMG)
    out = N.pairwise_ncc(df, band, mask=mask, tile_len=tile_len).collect()
    return {(r["i"], r["j"]): (r["n"], r["ncc"]) for r in out}


def test_ncc_linear_pair_is_one(spark):
    got = _ncc_rows(spark, [(1, 0, [1.0, 2.0, 3.0, 4.0]), (1, 1, [2.0, 4.0, 6.0, 8.0])])
    assert got[(0, 1)][0] == 4 and got[(0, 1)][1] == pytest.approx(1.0)


def test_ncc_asymmetric_mask(spark):
    got = _ncc_rows(spark, [(1, 0, [-1.0, 2.0, 3.0]), (1, 1, [1.0, 2.0, 3.0])])
    assert got[(0, 1)][0] == 3 and got[(0, 1)][1] == pytest.approx(12 / math.sqrt(156), abs=1e-9)
    swapped = _ncc_rows(spark, [(1, 0, [1.0, 2.0, 3.0]), (1, 1, [-1.0, 2.0, 3.0])])
    assert swapped[(0, 1)][0] == 2 and swapped[(0, 1)][1] == pytest.approx(1.0)
    both = _ncc_rows(spark, [(1, 0, [-1.0, 2.0, 3.0]), (1, 1, [1.0, 2.0, 3.0])], mask="both")
    assert both[(0, 1)][0] == 2


def test_ncc_nan_pixels_are_skipped(spark):
    got = _ncc_rows(spark, [(1, 0, [float("nan"), 1.0, 2.0, 3.0]), (1, 1, [5.0, 1.0, 2.0, 3.0])])
    assert got[(0, 1)] == (3, pytest.approx(1.0))


def test_ncc_degenerate_pairs_are_null(spark):
    got = _ncc_rows(
        spark,
        [(1, 0, [1.0, 2.0, 3.0]), (1, 1, [4.0, 4.0, 4.0]), (1, 2, [float("nan")] * 3), (1, 3, None)],
        band=4,
    )
    assert got[(0, 1)][1] is None  # constant image
    assert got[(0, 2)] == (0, None)  # no valid pixel
    assert got[(0, 3)] == (0, None)  # failed read: null pixel array
    assert len(got) == 6


def test_ncc_does_not_depend_on_tile_length(spark):
    rows = [(1, i, [float((i * 7 + p * 13) % 17 + 1) for p in range(10)]) for i in range(6)]
    whole = _ncc_rows(spark, rows, band=4)
    tiled = _ncc_rows(spark, rows, band=4, tile_len=3)
    assert whole.keys() == tiled.keys()
    for key, (n, v) in whole.items():
        assert tiled[key][0] == n and tiled[key][1] == pytest.approx(v, abs=1e-12)


def test_replace_value_is_exact_and_ignores_nan(spark):
    df = spark.createDataFrame([(1, 0, [0.0, -0.0, 1.0, float("nan")])], IMG)
    got = X.replace_value(df, 0.0, float("nan")).first()["pixels"]
    assert [math.isnan(v) for v in got] == [True, True, False, True] and got[2] == 1.0
    same = X.replace_value(df, float("nan"), 9.0).first()["pixels"]
    assert same[:3] == [0.0, 0.0, 1.0] and math.isnan(same[3])


def test_downsample_and_uint8_encoding(spark):
    df = spark.createDataFrame(
        [(1, 4, 4, [float(v) for v in range(16)]), (2, 5, 3, [float(v) for v in range(15)]), (3, 2, 2, None)],
        "image_id long, width int, height int, pixels array<float>",
    )
    got = {r["image_id"]: r for r in X.downsample(df, 1, encode=True).collect()}
    assert got[1]["pixels"] == [2.5, 4.5, 10.5, 12.5] and (got[1]["width"], got[1]["height"]) == (2, 2)
    assert list(got[1]["data"]) == [3, 5, 11, 13]
    assert got[2]["pixels"] == [3.0, 5.0] and (got[2]["width"], got[2]["height"]) == (2, 1)
    assert got[3]["pixels"] is None


def test_to_uint8_column(spark):
    df = spark.createDataFrame([([-3.0, 0.4, 0.5, 254.6, 300.0, float("nan")],)], "pixels array<float>")
    assert df.select(X.to_uint8_column().alias("u")).first()["u"] == [0, 0, 1, 255, 255, 0]


def _knn(spark, coords, targets, k):
    src = spark.createDataFrame([(1, i, c) for i, c in enumerate(coords)], "stack_id long, slice_index long, coord double")
    tgt = spark.createDataFrame([(1, t, float(p)) for t, p in enumerate(targets)], "stack_id long, target_id long, position double")
    rows = K.knn_1d(src, tgt, k).collect()
    out: dict[int, list[int]] = {}
    for r in sorted(rows, key=lambda r: (r["target_id"], r["rank"])):
        out.setdefault(r["target_id"], []).append(r["slice_index"])
    return out


def test_knn_demo_points(spark):
    coords = [0, 1, 2, 10, 3, 4, 7, 5, 6, 8, 9, 11]
    assert _knn(spark, [float(c) for c in coords], [0], 4)[0] == [0, 1, 2, 4]


def test_knn_ties_prefer_smaller_ids(spark):
    assert _knn(spark, [0.0, 2.0, 2.0, 2.0], [1], 2)[0] == [0, 1]


def test_knn_k_above_source_count(spark):
    assert len(_knn(spark, [0.0, 5.0], [1], 5)[0]) == 2


def test_knn_ignores_sources_without_coordinate(spark):
    assert _knn(spark, [None, float("nan"), 3.0, 1.0], [0], 3)[0] == [3, 2]


def test_gauss_weight_values(spark):
    df = spark.createDataFrame([(0.0,), (1.0,), (2.0,)], "d double")
    got = [r["w"] for r in df.select(K.gauss_weight(F.col("d"), 0.5).alias("w")).orderBy("d").collect()]
    assert got == pytest.approx([1.0, math.exp(-2), math.exp(-8)])


def test_weighted_merge_uses_positive_pixels_only(spark):
    rows = spark.createDataFrame(
        [(1, 0, 1.0, [10.0, 0.0, -1.0]), (1, 0, 0.5, [20.0, 30.0, float("nan")])],
        "stack_id long, target_id long, weight double, pixels array<float>",
    )
    got = M.weighted_merge(rows).first()["pixels"]
    assert got[0] == pytest.approx(40 / 3, rel=1e-6) and got[1] == pytest.approx(30.0) and got[2] is None


def test_weighted_merge_of_one_source_is_identity_on_positive_pixels(spark):
    rows = spark.createDataFrame([(1, 3, 0.25, [5.0, 7.0, 0.0])], "stack_id long, target_id long, weight double, pixels array<float>")
    got = M.weighted_merge(rows).first()["pixels"]
    assert got[:2] == [5.0, 7.0] and got[2] is None


def test_manifest_tokens_split_on_any_white_space(spark):
    # made-up manifest bodies with mixed separators
    df = spark.createDataFrame(
        [(1, 9, "  a.tif\tb.tif \n\n c.tif  a.tif\n"), (2, 9, " \t ")],
        "manifest_id long, stack_id long, body string",
    ).withColumn("uploaded_at", F.current_timestamp())
    toks = CAT.manifest_tokens(df)
    got = sorted((r["manifest_id"], r["position"], r["name"]) for r in toks.collect())
    assert got == [(1, 0, "a.tif"), (1, 1, "b.tif"), (1, 2, "c.tif"), (1, 3, "a.tif")]
    sliced = sorted((r["position"], r["name"]) for r in CAT.slice_tokens(toks, 1, 10).collect())
    assert sliced == [(0, "b.tif"), (1, "c.tif"), (2, "a.tif")]


def test_fill_pattern(spark):
    df = spark.createDataFrame([("stk/sec_%05d.tif", 42)], "p string, i int")
    assert df.select(CAT.fill_pattern(F.col("p"), F.col("i")).alias("x")).first()["x"] == "stk/sec_00042.tif"


def test_number_parsing_rejects_junk(spark):
    # made-up transform lines, including junk
    lines = ["3.5,7", " -1.25e2 , x", "x", "", "n/a", "12,5;0.7", "NaN,1", ".5", "7."]
    df = spark.createDataFrame([(i, i, s) for i, s in enumerate(lines)], "line_id long, slice_index int, line string")
    got = [r["value"] for r in C.extract_csv(df, strict=False).orderBy("line_id").collect()]
    assert got == [3.5, -125.0, None, None, None, 12.0, None, 0.5, 7.0]
    second = C.extract_csv(df.limit(1), field=1).first()["value"]
    assert second == 7.0
    with pytest.raises(ValueError):
        C.extract_csv(df.where(F.col("line") == "x"))


def test_tile_round_trip_and_missing_chunk(spark):
    df = spark.createDataFrame([(1, [float(v) for v in range(7)]), (2, [1.0])], "image_id long, pixels array<float>")
    tiles = TL.tile(df, 3)
    assert tiles.count() == 4
    images, broken = TL.untile(tiles)
    assert {r["image_id"]: r["pixels"] for r in images.collect()}[1] == [float(v) for v in range(7)]
    assert broken.count() == 0
    _, broken = TL.untile(tiles.where(~((F.col("image_id") == 1) & (F.col("chunk_id") == 1))))
    assert [(r["image_id"], r["reason"]) for r in broken.collect()] == [(1, "missing_chunk")]


def test_validation_reasons_for_odd_rows(spark):
    stacks = spark.createDataFrame([(1, 2, 2, 8)], "stack_id long, width int, height int, bit_depth int")
    rows = [
        (1, 1, 0, 2, 2, [1.0, 2.0, 3.0, 4.0]),
        (2, 1, 1, 2, 2, [1.0, 2.0, 3.0]),
        (3, 1, 2, 2, 2, None),
        (4, 1, 3, 1, 4, [1.0, 2.0, 3.0, 4.0]),
        (5, 1, 4, 2, 2, [1.0, 2.0, 3.0, 256.0]),
        (6, 9, 0, 2, 2, [1.0, 2.0, 3.0, 4.0]),
        (7, 1, 5, 2, 2, [float("nan"), 2.0, 3.0, 255.0]),
    ]
    images = spark.createDataFrame(rows, "image_id long, stack_id long, slice_index int, width int, height int, pixels array<float>")
    got = {r["image_id"]: r["reason"] for r in V.with_reason(images, stacks).collect()}
    assert got == {
        1: None,
        2: "length_mismatch",
        3: "null_pixels",
        4: "header_mismatch",
        5: "out_of_range",
        6: "unknown_stack",
        7: None,
    }


def test_current_image_prefers_latest_acquisition(spark):
    stacks = spark.createDataFrame([(1, 1, 1, 8)], "stack_id long, width int, height int, bit_depth int")
    rows = [
        (10, 1, 0, 1, 1, [1.0], "2026-03-01 00:00:00"),
        (11, 1, 0, 1, 1, [2.0], "2026-03-02 00:00:00"),
        (11, 1, 0, 1, 1, [2.0], "2026-03-02 00:00:00"),
        (12, 1, 0, 1, 1, [3.0], None),
        (13, 1, 1, 1, 1, [4.0], None),
    ]
    images = spark.createDataFrame(
        rows, "image_id long, stack_id long, slice_index int, width int, height int, pixels array<float>, acquired_at string"
    ).withColumn("acquired_at", F.to_timestamp("acquired_at"))
    got = {r["slice_index"]: r["image_id"] for r in V.current_images(images, stacks).collect()}
    assert got == {0: 11, 1: 13}


def test_ncc_band_per_group_equals_separate_runs(spark):
    rows = [(g, i, [float((i * 5 + p * (g + 3)) % 11 + 1) for p in range(8)]) for g in (1, 2) for i in range(7)]
    df = spark.createDataFrame(rows, IMG)
    bands = spark.createDataFrame([(1, 2), (2, 5)], "stack_id long, band int")
    together = N.pairwise_ncc(df.join(bands, "stack_id"), "band").collect()
    got = {(r["stack_id"], r["i"], r["j"]): r["ncc"] for r in together}
    want = {}
    for g, band in ((1, 2), (2, 5)):
        for r in N.pairwise_ncc(df.where(F.col("stack_id") == g), band).collect():
            want[(g, r["i"], r["j"])] = r["ncc"]
    assert got.keys() == want.keys()
    for key, v in want.items():
        assert got[key] == pytest.approx(v, abs=1e-12)


def test_downsample_level_per_row(spark):
    px = [float(v) for v in range(16)]
    df = spark.createDataFrame([(1, 4, 4, px, 1), (2, 4, 4, px, 2), (3, 4, 4, px, 0)],
                               "image_id long, width int, height int, pixels array<float>, level int")
    got = {r["image_id"]: r["pixels"] for r in X.downsample(df, "level").collect()}
    assert got[1] == [2.5, 4.5, 10.5, 12.5] and got[2] == [7.5] and got[3] == px


def test_best_matches_sort_few_of_the_pairs(spark):
    from stackspark.operators import quality as Q

    pairs = [(s, i, j, None if (i + j) % 11 == 0 else (i * j * 7919 % 50) / 50) for s in (1, 2) for i in range(40) for j in range(i + 1, 40)]
    scores = spark.createDataFrame(pairs, "stack_id long, i int, j int, ncc double").coalesce(1)
    want = {}
    for s, i, j, ncc in pairs:
        if ncc is not None:
            want.setdefault((s, i), []).append((-ncc, j))
            want.setdefault((s, j), []).append((-ncc, i))
    want = {(*key, rank + 1, z, -ncc) for key, near in want.items() for rank, (ncc, z) in enumerate(sorted(near)[:3])}
    assert {tuple(r) for r in Q.best_matches(scores, 3).collect()} == want
    assert Q._best_of_pieces(scores.where("ncc IS NOT NULL"), 3).count() == len(want)


def test_exact_duplicates_compare_whole_arrays(spark):
    from stackspark.operators import quality as Q

    nan = float("nan")
    rows = [
        (1, 2, 1, [1.0, nan]),
        (2, 2, 1, [1.0, nan]),
        (3, 1, 2, [1.0, nan]),  # same values, other shape
        (4, 2, 1, [0.0, 5.0]),
        (5, 2, 1, [-0.0, 5.0]),
        (5, 2, 1, [-0.0, 5.0]),  # re-delivery counts once
        (6, 2, 1, [0.0, 5.0]),
        (7, 2, 1, None),
        (8, 2, 1, None),
        (9, 2, 1, [9.0, 9.0]),
    ]
    df = spark.createDataFrame(rows, "image_id long, width int, height int, pixels array<float>")
    got = sorted((r["first_id"], r["n"], list(r["image_ids"])) for r in Q.exact_duplicates(df).collect())
    assert got == [(1, 2, [1, 2]), (4, 3, [4, 5, 6])]


def test_knn_long_tie_runs_spanning_buckets(spark):
    # 100 sources on one coordinate are split over several range buckets
    assert _knn(spark, [0.0] * 100, [1, -1], 3) == {0: [0, 1, 2], 1: [0, 1, 2]}
    assert _knn(spark, [0.0, 0.0], [1], 1)[0] == [0]


def test_kept_images_are_packed_before_they_are_shuffled(spark):
    stacks = spark.createDataFrame([(1, 2, 1, 8), (2, 3, 1, 8)], "stack_id long, width int, height int, bit_depth int")
    images = spark.createDataFrame(
        [(10, 1, 0, 2, 1, [1.0, 2.0]), (11, 1, 0, 2, 1, [3.0, float("nan")]), (12, 2, 5, 3, 1, [0.0, 7.5, 9.0]), (13, 2, 6, 3, 1, [1.0])],
        "image_id long, stack_id long, slice_index int, width int, height int, pixels array<float>",
    ).withColumn("acquired_at", F.lit(None).cast("timestamp"))
    current = V.current_images(images, stacks, packed=True)
    assert dict(current.dtypes)["pixels"] == "binary"
    got = {(r["stack_id"], r["slice_index"]): r["pixels"] for r in PL.kept_images(images, stacks).collect()}
    assert sorted(got) == [(1, 0), (2, 5)] and got[2, 5] == [0.0, 7.5, 9.0]
    assert got[1, 0][0] == 3.0 and math.isnan(got[1, 0][1])


def test_sources_are_sent_once_to_a_run_of_targets(spark):
    rng = np.random.default_rng(3)
    pixels = np.where(rng.random((30, 6)) < 0.3, 0, rng.integers(1, 200, (30, 6))).astype(float)
    pixels[4, 2], pixels[:, 5] = np.nan, 0
    images = spark.createDataFrame([(1, i, p.tolist()) for i, p in enumerate(pixels)], IMG)
    weights = spark.createDataFrame(
        [(1, i, t, 0.1 + (i + t) % 5) for t in range(70) for i in range(t % 25, t % 25 + 5)], "stack_id long, slice_index int, target_id long, weight double"
    )
    runs = M.lookup_join(X.pack(images), M.target_runs(weights, F.lit(6)), strict=False)
    assert runs.count() == 29 + 10  # not one row for each of the 350 weights
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        got = {r["target_id"]: r["pixels"] for r in M.weighted_merge(runs).collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    single = {r["target_id"]: r["pixels"] for r in M.weighted_merge(M.lookup_join(images, weights, strict=False)).collect()}
    assert sorted(got) == list(range(70))
    assert all(got[t][5] is None for t in got)
    for t, expected in single.items():
        assert [v is None for v in got[t]] == [v is None for v in expected]
        assert [v or 0 for v in got[t]] == pytest.approx([v or 0 for v in expected], rel=1e-6)


def test_weighted_merge_carries_a_target_across_arrow_batches(spark):
    rows = [(1, t, float(i + 1), [float(i + t), float(2 * i + 1)]) for t in range(3) for i in range(5)]
    df = spark.createDataFrame(rows, "stack_id long, target_id long, weight double, pixels array<float>")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "2")
    try:
        got = {r["target_id"]: r["pixels"] for r in M.weighted_merge(df.repartition(1)).collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    for t in range(3):
        contrib = [(w, p) for (_, tt, w, p) in rows if tt == t]
        for px in range(2):
            pairs = [(w, p[px]) for w, p in contrib if p[px] > 0]
            want = sum(w * v for w, v in pairs) / sum(w for w, _ in pairs)
            assert got[t][px] == pytest.approx(want, rel=1e-6)


def test_chunk_length_never_changes_a_score(spark):
    rng = np.random.default_rng(3)
    rows = [(1, i, rng.integers(0, 9, 50).astype(float).tolist()) for i in range(5)] + [(2, 0, []), (2, 1, [])]
    images = spark.createDataFrame(rows, "stack_id long, slice_index int, pixels array<float>")
    scores = [{(r.stack_id, r.i, r.j): (r.n, r.ncc) for r in N.pairwise_ncc(images, 3, tile_len=n).collect()} for n in (7, 50, 65536)]
    assert scores[0].keys() == scores[1].keys() == scores[2].keys() and scores[2][2, 0, 1] == (0, None)
    for key, (n, ncc) in scores[2].items():
        assert all(s[key] == (n, pytest.approx(ncc)) for s in scores)
    uneven = spark.createDataFrame([(1, 0, [1.0] * 14), (1, 1, [1.0] * 21)], images.schema)
    for n in (7, 65536):
        with pytest.raises(Exception, match="differ in pixel count"):
            N.pairwise_ncc(uneven, 3, tile_len=n).collect()


def test_nearest_neighbours_do_not_depend_on_exchange_reuse(spark):
    rng = np.random.default_rng(4)
    coords = rng.integers(0, 500, 2000) / 4
    sources = spark.createDataFrame([(1, i, float(c)) for i, c in enumerate(coords)], "stack_id long, slice_index int, coord double")
    targets = spark.createDataFrame([(1, i, i * 1.7) for i in range(80)], "stack_id long, target_id long, position double")
    want = {(t, r + 1): int(i) for t in range(80) for r, i in enumerate(np.lexsort((np.arange(2000), abs(coords - t * 1.7)))[:4])}
    for reuse in ("true", "false"):
        spark.conf.set("spark.sql.exchange.reuse", reuse)
        try:
            assert {(r.target_id, r["rank"]): r.slice_index for r in K.knn_1d(sources, targets, 4).collect()} == want
        finally:
            spark.conf.unset("spark.sql.exchange.reuse")


def test_infinite_coordinates_and_huge_headers_are_quarantined(spark):
    lines = spark.createDataFrame(
        [(1, 1, 0, "1e999,x", None), (2, 1, 1, " 2.5 ,x", None)], "line_id long, stack_id long, slice_index int, line string, loaded_at timestamp")
    good, bad = C.ingest_transforms(lines)
    assert [r.coord for r in good.collect()] == [2.5] and [r.line_id for r in bad.collect()] == [1]
    image = spark.createDataFrame([(1, 50000, 50000, [1.0])], "stack_id long, width int, height int, pixels array<float>")
    stacks = spark.createDataFrame([(1, 50000, 50000, 8)], "stack_id long, width int, height int, bit_depth int")
    assert V.with_reason(image, stacks).first().reason == "length_mismatch"


def test_a_replayed_batch_leaves_the_quarantine_unchanged(spark, tmp_path):
    bad = spark.createDataFrame([(1, "a"), (1, "a"), (2, "b")], "line_id long, reason string")
    for _ in range(2):
        jobs.quarantine(bad, str(tmp_path / "bad"), "line_id")
        assert spark.read.parquet(str(tmp_path / "bad")).count() == 2


def test_strict_lookup_needs_and_checks_the_sources(spark):
    images = spark.createDataFrame([(1, 0, [1.0]), (1, 1, [1.0])], "stack_id long, slice_index int, pixels array<float>")
    weights = spark.createDataFrame([(1, 0, 0, 1.0)], "stack_id long, target_id long, slice_index int, weight double")
    with pytest.raises(ValueError, match="needs the sources"):
        M.lookup_join(images, weights)
    with pytest.raises(ValueError, match="without coordinate"):
        M.lookup_join(images, weights, sources=images.limit(1))
    assert M.lookup_join(images, weights, sources=images).count() == 1


def test_small_bands_score_the_same_pairs_in_wide_groups_as_in_single_ones(spark):
    rng = np.random.default_rng(3)
    rows = [(1, i, rng.random(6).tolist()) for i in range(50) if i != 16]
    images = spark.createDataFrame(rows, "stack_id long, slice_index int, pixels array<float>").withColumn("band", F.lit(4))
    single = {(r.i, r.j): r.ncc for r in N.pairwise_ncc(images, 4, block=1).collect()}
    assert set(single) == {(i, j) for _, i, _ in rows for _, j, _ in rows if 0 < j - i < 4}
    assert N.bucket_for(4, 100) > 4
    for band in (4, "band"):
        assert {(r.i, r.j): pytest.approx(r.ncc) for r in N.pairwise_ncc(images, band).collect()} == single


def test_wide_bands_are_split_into_calls_of_few_buckets(spark, monkeypatch):
    rng = np.random.default_rng(4)
    rows = [(1, i, rng.random(6).tolist()) for i in range(30) if i != 16]
    images = spark.createDataFrame(rows, "stack_id long, slice_index int, pixels array<float>").withColumn("band", F.lit(20))
    want = {(i, j): pytest.approx(np.corrcoef(a, b)[0, 1], abs=1e-6) for _, i, a in rows for _, j, b in rows if 0 < j - i < 20}
    sizes = []
    monkeypatch.setattr(N, "MIN_BUCKET", 1)
    monkeypatch.setattr(N, "MAX_BUCKET", 3)
    for band in (20, "band"):
        for block in (None, 1, 7, 19):
            got = N.pairwise_ncc(images, band, block=block).collect()
            sizes.append(len(got))
            assert {(r.i, r.j): r.ncc for r in got} == want
    assert set(sizes) == {len(want)}
