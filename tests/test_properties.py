"""Randomised checks of the distributed recipes against brute force on small inputs."""

from __future__ import annotations

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from stackspark.operators import knn as K
from stackspark.operators import ncc as N
from stackspark.operators import pairs as P

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(
    ids=st.lists(st.integers(0, 60), min_size=0, max_size=40),
    band=st.integers(1, 70),
    block=st.integers(1, 9),
)
def test_band_pairs_equal_brute_force(spark, ids, band, block):
    df = spark.createDataFrame([(1, i) for i in ids], "stack_id long, slice_index int")
    got = sorted((r["i"], r["j"]) for r in P.band_pairs(df, band, block=block).collect())
    uniq = sorted(set(ids))
    want = sorted((a, b) for a in uniq for b in uniq if b > a and b - a < band)
    assert got == want


@SETTINGS
@given(
    # Coordinates on a 1e-3 grid with many exact ties, like parsed transform values; see knn_1d
    # for distinct coordinates closer than the rounding of their distance to a target.
    coords=st.lists(st.one_of(st.integers(-5, 5).map(float), st.integers(-5000, 5000).map(lambda v: v / 1000)),
                    min_size=1, max_size=30),
    targets=st.lists(st.integers(-6, 6).map(float), min_size=1, max_size=8),
    k=st.integers(1, 7),
)
def test_knn_equals_brute_force_with_ties(spark, coords, targets, k):
    src = spark.createDataFrame([(1, i, c) for i, c in enumerate(coords)], "stack_id long, slice_index long, coord double")
    tgt = spark.createDataFrame([(1, t, p) for t, p in enumerate(targets)], "stack_id long, target_id long, position double")
    got = sorted((r["target_id"], r["rank"], r["slice_index"]) for r in K.knn_1d(src, tgt, k).collect())
    want = []
    for t, p in enumerate(targets):
        order = sorted(range(len(coords)), key=lambda i: (abs(coords[i] - p), i))[:k]
        want += [(t, rank + 1, i) for rank, i in enumerate(order)]
    assert got == sorted(want)


@SETTINGS
@given(seed=st.integers(0, 10_000), n=st.integers(2, 9), band=st.integers(2, 6), tile_len=st.sampled_from([65536, 2, 5]))
def test_ncc_equals_pearson_over_valid_pixels(spark, seed, n, band, tile_len):
    rng = np.random.default_rng(seed)
    px = rng.integers(0, 6, size=(n, 12)).astype(float)
    px[rng.random(px.shape) < 0.1] = np.nan
    rows = [(1, i, [float(v) for v in px[i]]) for i in range(n)]
    df = spark.createDataFrame(rows, "stack_id long, slice_index int, pixels array<float>")
    got = {(r["i"], r["j"]): (r["n"], r["ncc"]) for r in N.pairwise_ncc(df, band, tile_len=tile_len).collect()}
    for i in range(n):
        for j in range(i + 1, min(n, i + band)):
            a, b = px[i], px[j]
            ok = ~np.isnan(a) & ~np.isnan(b) & (b >= 1e-8)
            cnt, value = got[(i, j)]
            assert cnt == ok.sum()
            va, vb = a[ok], b[ok]
            if cnt == 0 or np.var(va) <= 1e-12 * np.mean(va * va) or np.var(vb) <= 1e-12 * np.mean(vb * vb):
                assert value is None
            else:
                assert abs(value - np.corrcoef(va, vb)[0, 1]) < 1e-9
    assert len(got) == sum(min(n, i + band) - i - 1 for i in range(n))
