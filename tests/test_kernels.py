"""Numpy kernels on plain arrays: block means, 8-bit conversion, masked pair statistics."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pytest

from stackspark.functions import kernels


def test_downsample_levels_of_a_ramp():
    img = np.arange(16, dtype=np.float64)[None, :]
    one, w, h = kernels.downsample_block(img, 4, 4, 1)
    assert (w, h) == (2, 2)
    assert one[0].tolist() == [2.5, 4.5, 10.5, 12.5]
    two, w, h = kernels.downsample_block(img, 4, 4, 2)
    assert (w, h) == (1, 1) and two[0].tolist() == [7.5]


def test_downsample_crops_the_odd_edge():
    img = np.arange(15, dtype=np.float64)[None, :]
    out, w, h = kernels.downsample_block(img, 5, 3, 1)
    assert (w, h) == (2, 1)
    assert out[0].tolist() == [3.0, 5.0]


def test_downsample_nan_spoils_its_block_only():
    img = np.arange(16, dtype=np.float64)
    img[0] = np.nan
    out, _, _ = kernels.downsample_block(img[None, :], 4, 4, 1)
    assert math.isnan(out[0, 0]) and out[0, 1:].tolist() == [4.5, 10.5, 12.5]


def test_one_pass_level_equals_repeated_halving():
    rng = np.random.default_rng(3)
    img = rng.integers(0, 255, size=(3, 24 * 20)).astype(np.float64)
    direct, w2, h2 = kernels.downsample_block(img, 24, 20, 2)
    half, w1, h1 = kernels.downsample_block(img, 24, 20, 1)
    twice, w3, h3 = kernels.downsample_block(half, w1, h1, 1)
    assert (w2, h2) == (w3, h3)
    np.testing.assert_allclose(direct, twice)


def test_to_uint8_clamps_and_rounds_half_up():
    vals = np.array([-3.0, 0.4, 0.5, 254.6, 300.0, np.nan])
    assert kernels.to_uint8(vals).tolist() == [0, 0, 1, 255, 255, 0]


def test_dense_rows_turns_a_null_row_into_nan():
    arr = pa.array([[1.0, 2.0], None, [3.0, 4.0]], pa.list_(pa.float32()))
    out = kernels.dense_rows(arr)
    assert out.shape == (3, 2)
    assert np.isnan(out[1]).all() and out[2].tolist() == [3.0, 4.0]


def test_dense_rows_rejects_mixed_lengths():
    arr = pa.array([[1.0, 2.0], [3.0]], pa.list_(pa.float32()))
    with pytest.raises(ValueError):
        kernels.dense_rows(arr)


def _pearson(a, b):
    return float(np.corrcoef(a, b)[0, 1])


def test_block_statistics_give_pearson_over_valid_pixels():
    rng = np.random.default_rng(7)
    a = rng.normal(size=(4, 50))
    b = rng.normal(size=(5, 50)) + 2.0
    a[0, 3] = np.nan
    b[1, 7] = np.nan
    b[2, 9] = 0.0  # below the validity threshold of the upper image
    s = kernels.block_statistics(a, b, "b")
    for i in range(4):
        for j in range(5):
            ok = ~np.isnan(a[i]) & ~np.isnan(b[j]) & (b[j] >= kernels.MIN_VALID)
            n = s["n"][i, j]
            assert n == ok.sum()
            ncc = (n * s["sab"][i, j] - s["sa"][i, j] * s["sb"][i, j]) / math.sqrt(
                n * s["saa"][i, j] - s["sa"][i, j] ** 2
            ) / math.sqrt(n * s["sbb"][i, j] - s["sb"][i, j] ** 2)
            assert ncc == pytest.approx(_pearson(a[i][ok], b[j][ok]), abs=1e-12)


def test_asymmetric_mask_only_tests_the_upper_image_against_the_threshold():
    a = np.array([[-1.0, 2.0, 3.0]])
    b = np.array([[1.0, 2.0, 3.0]])
    assert kernels.block_statistics(a, b, "b")["n"][0, 0] == 3
    assert kernels.block_statistics(b, a, "b")["n"][0, 0] == 2
    assert kernels.block_statistics(a, b, "both")["n"][0, 0] == 2


def test_large_batches_are_worked_on_in_pieces(monkeypatch):
    monkeypatch.setattr(kernels, "PIECE_PIXELS", 5)
    rows = [[1.0, 2.0], None, [3.0, 4.0, 5.0], [6.0] * 7, [], [7.0]]
    batch = pa.RecordBatch.from_arrays([pa.array(rows, pa.list_(pa.float32()))], names=["pixels"])
    pieces = list(kernels.in_pieces([batch]))
    assert [p.num_rows for p in pieces] == [3, 1, 2] and [r for p in pieces for r in p.column(0).to_pylist()] == rows
    starts, lengths, values = kernels.list_values(pieces[2].column(0))
    assert (list(starts), list(lengths), list(values)) == ([0, 0], [0, 1], [7.0])


def test_packed_pixels_are_smaller_and_come_back_without_loss():
    rng = np.random.default_rng(5)
    for kind in (pa.float32(), pa.float64()):
        rows = [rng.integers(0, 256, 900).astype(float).tolist(), None, [0.1, float("nan"), -0.0, 3e38] * 225]
        arr = pa.array(rows, pa.list_(kind))
        packed = kernels.packed(arr)
        np.testing.assert_array_equal(kernels.unpacked(packed), kernels.dense_rows(arr))
        assert len(packed[0].as_py()) < 900 * 4 / 2
    assert kernels.unpacked(kernels.packed(pa.array([[], []], pa.list_(pa.float32())))).shape == (2, 0)


def test_listed_pairs_have_the_sums_of_their_block():
    rng = np.random.default_rng(2)
    pixels = rng.integers(1, 200, (9, 12)).astype(float)
    pixels[2, 3] = pixels[5, :] = np.nan
    pixels[7, 1] = 0  # counts in the lower image only
    left, right = np.divmod(rng.permutation(81), 9)
    block = kernels.block_statistics(pixels, pixels)
    for name, found in zip(("n", "sa", "saa", "sb", "sbb", "sab"), kernels.listed_statistics(pixels, left, right)):
        np.testing.assert_allclose(found, block[name][left, right], err_msg=name)
