"""Positions estimated from similarity against a dense least-squares fit."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from stackspark.operators import positions as P


def expected(slices: list[tuple], scores: list[tuple]) -> dict:
    """Curve, distances and least squares of each stack, by plain numpy."""
    out = {}
    for stack in {s for s, _ in slices}:
        own = sorted(i for s, i in slices if s == stack)
        pairs = [(i, j, v) for s, i, j, v in scores if s == stack and v is not None]
        curve = [(0.0, 1.0)]
        for d in sorted({j - i for i, j, _ in pairs}):
            mean = np.mean([v for i, j, v in pairs if j - i == d])
            if mean < curve[-1][1] - 1e-9:
                curve.append((float(d), mean))
        ds, vs = np.array(curve[::-1]).T
        group = {i: i for i in own}
        for _ in own:
            for i, j, _v in pairs:
                group[i] = group[j] = min(group[i], group[j])
        matrix = np.zeros((len(pairs) + len(own), len(own)))
        right = np.zeros(len(matrix))
        for row, (i, j, v) in enumerate(pairs):
            matrix[row, own.index(j)], matrix[row, own.index(i)], right[row] = 1, -1, np.interp(v, vs, ds)
        for row, i in enumerate(own, len(pairs)):
            if group[i] == i:
                matrix[row, own.index(i)], right[row] = 1, i - own[0]
        x = np.linalg.lstsq(matrix, right, rcond=None)[0]
        out |= {(stack, i): x[k] for k, i in enumerate(own)}
    return out


@pytest.mark.parametrize("band, count", [(2, 9), (4, 70), (7, 40)])
def test_equals_a_dense_fit(spark, band, count):
    """Made-up scores over stacks with gaps, null scores, separate groups, lone slices and several rounds of elimination."""
    rng = np.random.default_rng(band)
    slices, scores = [(3, 5)], []
    for stack, start, size in ((1, 0, count), (2, 11, count // 2), (4, 2, band)):
        own = [i for i in range(start, start + size) if rng.random() < 0.9]
        slices += [(stack, i) for i in own]
        where = {i: i + rng.normal(0, 0.3) for i in own}
        for i in own:
            for j in own:
                if i < j < i + band and not i < start + size // 2 <= j:
                    v = float(np.exp(-abs(where[j] - where[i]) / 5) + rng.normal(0, 0.02))
                    scores.append((stack, i, j, None if rng.random() < 0.1 else min(v, 1.0)))
    table = spark.createDataFrame(slices, "stack_id long, slice_index int")
    got = P.estimate_coords(table, spark.createDataFrame(scores, "stack_id long, i int, j int, ncc double"), band).collect()
    want = expected(slices, scores)
    assert len(got) == len(want)
    for row in got:
        assert row["coord"] == pytest.approx(want[row["stack_id"], row["slice_index"]], abs=1e-6)


def test_without_scores_slices_keep_their_places(spark):
    table = spark.createDataFrame([(1, 4), (1, 6)], "stack_id long, slice_index int")
    none = spark.createDataFrame([], "stack_id long, i int, j int, ncc double")
    assert sorted(map(tuple, P.estimate_coords(table, none, 5).collect())) == [(1, 4, 0.0), (1, 6, 2.0)]
    assert P.estimate_coords(table.limit(0), none, 5).filter(F.lit(True)).collect() == []
