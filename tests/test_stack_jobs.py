"""Jobs over whole stacks on a small made-up set of tables, against plain Python."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest
from stackspark.operators import objects as OBJ
from stackspark.operators import similar as SIM

NAN = float("nan")
STACKS = "stack_id long, width int, height int, bit_depth int, scans_per_section int, name_pattern string"
IMAGES = "image_id long, stack_id long, slice_index int, path string, width int, height int, pixels array<float>, acquired_at timestamp, ingested_at timestamp"


def image(number, stack, z, pixels, width=3, height=2, path=None):
    return number, stack, z, path or f"s{stack}_{z}", width, height, pixels, None, None


@pytest.fixture(scope="module")
def tables(spark):
    """Two made-up stacks of 3 x 2 images: gaps, a repeated row, a path carried by two slices, NaN and a broken row."""
    rng = np.random.default_rng(1)
    noise = lambda: [float(x) for x in rng.integers(1, 200, 6)]
    rows = [image(10 + z, 1, z, noise()) for z in (0, 1, 2, 4, 7)]
    rows += [rows[0], image(30, 1, 5, [NAN, *noise()[1:]]), image(31, 1, 6, noise(), path="s1_1"), image(40, 2, 3, noise()), image(41, 2, 4, [1.0])]
    stacks = spark.createDataFrame([(1, 3, 2, 8, 1, "s1_%d"), (2, 3, 2, 8, 2, "s2_%d"), (3, 3, 2, 8, 1, "s3_%d")], STACKS)
    manifests = spark.createDataFrame(
        [(1, 1, "s1_0", "2026-01-01"), (2, 1, " s1_0 s1_1\ns1_1 gone s1_4 ", "2026-01-02"), (3, 2, "s2_3", "2026-01-01")],
        "manifest_id long, stack_id long, body string, uploaded_at string")
    lines = spark.createDataFrame([(10 * s + z, s, z, f"{z}.5", None) for s in (1, 2) for z in range(7)], "line_id long, stack_id long, slice_index int, line string, loaded_at timestamp")
    return spark.createDataFrame(rows, IMAGES), stacks, manifests, lines, {(r[1], r[2]): r[6] for r in rows if len(r[6]) == 6}


def same(a, b):
    return np.array_equal(np.asarray(a, np.float32), np.asarray(b, np.float32), equal_nan=True)


def ncc(a, b):
    """The masked correlation of two flat lists, pixel by pixel; (valid pixels, score or None)."""
    pairs = [(x, y) for x, y in zip(a, b) if x and y and x == x and y == y and y >= 1e-8]
    n, sa, sb = len(pairs), sum(x for x, _ in pairs), sum(y for _, y in pairs)
    saa, sbb, sab = sum(x * x for x, _ in pairs), sum(y * y for _, y in pairs), sum(x * y for x, y in pairs)
    va, vb = n * saa - sa * sa, n * sbb - sb * sb
    return n, (n * sab - sa * sb) / math.sqrt(va) / math.sqrt(vb) if n and va > 1e-12 * n * saa and vb > 1e-12 * n * sbb else None


@pytest.fixture(scope="module")
def shifted(spark):
    """Made-up slices of one picture, each cut out one step further on, with zeros, NaN, a gap, a lone stack and one too small for any window."""
    rng = np.random.default_rng(2)
    scene = rng.integers(0, 50, (20, 20)).astype(float)
    cuts = {(1, 0): (5, 5), (1, 1): (6, 5), (1, 4): (6, 7), (1, 5): (4, 7), (2, 3): (0, 0)}
    arrays = {k: scene[y:y + 6, x:x + 7].copy() for k, (y, x) in cuts.items()}
    arrays[1, 4][0, :5] = NAN
    arrays[3, 0] = arrays[3, 1] = np.full((1, 2), 3.0)
    rows = [(s, z, a.shape[1], a.shape[0], a.ravel().tolist()) for (s, z), a in arrays.items()]
    return spark.createDataFrame(rows, "stack_id long, slice_index int, width int, height int, pixels array<float>"), arrays


def test_scattered_partners_do_not_multiply_an_image(spark, monkeypatch):
    """Made-up slices of three kinds in turn, so that each has partners all over its stack."""
    monkeypatch.setattr(SIM, "GROUP", 2)
    monkeypatch.setattr(SIM, "CHUNK", 160)
    rng = np.random.default_rng(4)
    kinds = rng.integers(20, 200, (3, 16))
    images = spark.createDataFrame([(1, z, 4, 4, [float(x) for x in kinds[z % 3] + rng.integers(0, 3, 16)]) for z in range(60)], "stack_id long, slice_index int, width int, height int, pixels array<float>")
    met = SIM.possible_partners(images, 0.9).groupBy("idx").count().collect()
    assert len(met) == 60 and max(r["count"] for r in met) <= 4  # three groups of 20 slices meet, one of them with itself
    assert SIM.similar_pairs(images, 0.9).count() == 3 * 20 * 19 // 2


def flooded(bright, beside):
    """The first voxel of each voxel's object, found by walking from voxel to voxel."""
    first = {}
    for start in sorted(bright):
        todo = [] if start in first else [start]
        while todo:
            voxel = todo.pop()
            if voxel in bright and voxel not in first:
                first[voxel] = start
                todo += beside(*voxel)
    return first


def test_links_of_long_chains_lead_to_the_smallest_id(spark):
    ids = np.random.default_rng(5).permutation(300).tolist()
    links = [(1, a, b) for a, b in zip(ids[:200], ids[1:200])] + [(1, a, b) for a, b in zip(ids[200:], ids[201:])] + [(2, 5, 5), (2, 7, 6)]
    got = {(r["stack_id"], r["id"]): r["first"] for r in OBJ.smallest_linked(spark.createDataFrame(links, "stack_id long, a long, b long")).collect()}
    groups = [ids[:200], ids[200:]]
    assert got == {**{(1, i): min(g) for g in groups for i in g if i != min(g)}, (2, 7): 6}


def test_slices_stay_in_place_while_they_are_labelled(spark, tables):
    images = tables[0].select("stack_id", "slice_index", "width", "height", "pixels")
    plan = OBJ.label_slices(images, 0.5)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
