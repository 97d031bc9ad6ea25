"""Numpy kernels that run inside Arrow tasks on whole pixel arrays.

Spark partitions and shuffles the rows; these functions only turn the Arrow
columns of one batch (or one group) into dense numpy blocks and back.  They are
kept free of Spark imports so they can be unit-tested on plain arrays.
"""

from __future__ import annotations

import struct
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

# NCC validity threshold: a "b" pixel must be at least this large to count.
MIN_VALID = 1e-8
PIECE_PIXELS = 1 << 20  # pixels that are worked on at once
LISTED_PIXELS = 1 << 16  # pixels of each side when single pairs are compared; few enough to stay in a core's cache


def list_values(arr: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(offsets, lengths, values as float64) of a list<float> Arrow array; null rows have length 0."""
    if isinstance(arr, pa.ChunkedArray):
        arr = arr.combine_chunks() if arr.num_chunks != 1 else arr.chunk(0)
    if isinstance(arr, pa.LargeListArray):
        arr = arr.cast(pa.list_(arr.type.value_type))
    offsets = arr.offsets.to_numpy().astype(np.int64)
    lengths = np.diff(offsets)
    if arr.null_count:
        valid = arr.is_valid().to_numpy(zero_copy_only=False)
        lengths = np.where(valid, lengths, 0)
    first, last = int(offsets[0]), int(offsets[-1])  # of a slice, only its own values are converted
    values = arr.values[first:last].to_numpy(zero_copy_only=False).astype(np.float64, copy=False)
    return offsets[:-1] - first, lengths, values


def in_pieces(batches: Iterable[pa.RecordBatch], column: str = "pixels") -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in slices of about ``PIECE_PIXELS`` pixels, so that a function that copies them needs little memory."""
    for batch in batches:
        ends = np.cumsum(np.diff(batch.column(column).offsets.to_numpy().astype(np.int64)))
        at = 0
        while at < len(ends):
            before = ends[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(ends, before + PIECE_PIXELS, side="right")))
            yield batch.slice(at, to - at)
            at = to


def dense_rows(arr: pa.Array) -> np.ndarray:
    """All rows of a list<float> array as one (rows, length) float64 matrix.

    Non-null rows must share a length.  A null row (a failed read) becomes a row of
    NaN, so it has no valid pixel and pairs with it get n = 0.
    """
    starts, lengths, values = list_values(arr)
    if len(lengths) == 0:
        return np.zeros((0, 0))
    valid = arr.is_valid().to_numpy(zero_copy_only=False) if arr.null_count else np.ones(len(lengths), bool)
    widths = np.unique(lengths[valid])
    if len(widths) > 1:
        raise ValueError("images in one comparison group differ in pixel count")
    width = int(widths[0]) if len(widths) else 0
    out = np.full((len(lengths), width), np.nan)
    rows = np.nonzero(valid)[0]
    out[rows] = values[starts[rows, None] + np.arange(width)[None, :]]
    return out


def packed(arr: pa.Array) -> pa.Array:
    """The rows of a list<float> or list<double> array as compressed bytes, without loss; a null row stays null, a null element becomes NaN.

    The first bytes of all values stand together, then the second ones and so on, as those of neighbouring pixels are alike.
    """
    kind = np.dtype(np.float32 if arr.type.value_type == pa.float32() else np.float64)
    starts, lengths, values = list_values(arr)
    values = values.astype(kind, copy=False)
    valid = arr.is_valid().to_numpy(zero_copy_only=False)
    codec = pa.Codec("zstd", compression_level=1)
    rows = []
    for start, length, ok in zip(starts, lengths, valid):
        planes = values[start:start + length].view(np.uint8).reshape(-1, kind.itemsize).T.tobytes()
        rows.append(struct.pack("<BI", kind.itemsize, length) + codec.compress(planes, asbytes=True) if ok else None)
    return pa.array(rows, pa.binary())


def unpacked(arr: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Rows made by ``packed`` as one (rows, length) float64 matrix, like ``dense_rows``."""
    codec = pa.Codec("zstd")
    rows = arr.to_pylist()
    heads = [None if row is None else struct.unpack_from("<BI", row) for row in rows]
    widths = {head[1] for head in heads if head}
    if len(widths) > 1:
        raise ValueError("images in one comparison group differ in pixel count")
    width = widths.pop() if widths else 0
    out = np.full((len(rows), width), np.nan)
    for at, (head, row) in enumerate(zip(heads, rows)):
        if head and width:
            planes = np.frombuffer(codec.decompress(row[5:], head[0] * width), np.uint8).reshape(head[0], width)
            out[at] = np.ascontiguousarray(planes.T).view(f"f{head[0]}")[:, 0]
    return out


def float_list_array(rows: list[np.ndarray | None], value_type: pa.DataType = pa.float32()) -> pa.Array:
    """Build a list array from per-row numpy vectors (None gives a null row)."""
    lengths = np.array([0 if r is None else len(r) for r in rows], dtype=np.int32)
    offsets = np.zeros(len(rows) + 1, dtype=np.int32)
    np.cumsum(lengths, out=offsets[1:])
    parts = [r for r in rows if r is not None and len(r)]
    np_type = np.float32 if value_type == pa.float32() else np.float64
    flat = np.concatenate(parts).astype(np_type, copy=False) if parts else np.zeros(0, dtype=np_type)
    mask = pa.array([r is None for r in rows], pa.bool_())
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(flat, value_type), mask=mask)


# ---------------------------------------------------------------------------
# Pyramid downsampling and 8-bit conversion
# ---------------------------------------------------------------------------


def downsample_block(images: np.ndarray, width: int, height: int, level: int) -> tuple[np.ndarray, int, int]:
    """Mean over 2^level x 2^level blocks of (m, height*width) row-major images.

    The right and bottom remainders are cropped; a NaN anywhere in a block makes the
    block NaN.  Returns the (m, h'*w') result in float64 and the new sides.
    """
    f = 1 << level
    new_w, new_h = width // f, height // f
    m = images.shape[0]
    if level == 0:
        return images, width, height
    if new_w == 0 or new_h == 0:
        return np.zeros((m, 0)), new_w, new_h
    cube = images.reshape(m, height, width)[:, : new_h * f, : new_w * f]
    means = cube.reshape(m, new_h, f, new_w, f).mean(axis=(2, 4))
    return means.reshape(m, new_h * new_w), new_w, new_h


def to_uint8(values: np.ndarray) -> np.ndarray:
    """Float pixels to 8 bit without rescaling: NaN -> 0, clamp to 0..255, round half up."""
    out = np.floor(np.clip(values, 0.0, 255.0) + 0.5)
    out = np.where(np.isnan(values), 0.0, out)
    return out.astype(np.uint8)


def downsample_arrays(
    widths: np.ndarray, heights: np.ndarray, pixels: pa.Array, level: int | np.ndarray
) -> tuple[np.ndarray, np.ndarray, list[np.ndarray | None]]:
    """Downsample every row of a batch by its level; rows of equal shape and level are processed together."""
    starts, lengths, values = list_values(pixels)
    n = len(widths)
    out_w = np.zeros(n, dtype=np.int32)
    out_h = np.zeros(n, dtype=np.int32)
    out: list[np.ndarray | None] = [None] * n
    valid = pixels.is_valid().to_numpy(zero_copy_only=False) if n else np.zeros(0, bool)
    levels = np.broadcast_to(np.asarray(level, dtype=np.int64), (n,))
    shape_key = (widths.astype(np.int64) * 1_000_003 + heights.astype(np.int64)) * 64 + levels
    for key in np.unique(shape_key[valid]) if n else []:
        rows = np.nonzero((shape_key == key) & valid)[0]
        w, h = int(widths[rows[0]]), int(heights[rows[0]])
        level = int(levels[rows[0]])
        if np.any(lengths[rows] != w * h):
            raise ValueError("pixel count differs from width*height; validate images first")
        block = values[starts[rows, None] + np.arange(w * h)[None, :]]
        res, nw, nh = downsample_block(block, w, h, level)
        res32 = res.astype(np.float32)
        for pos, r in enumerate(rows):
            out[r] = res32[pos]
            out_w[r], out_h[r] = nw, nh
    return out_w, out_h, out


def binary_array(rows: list[np.ndarray | None]) -> pa.Array:
    """uint8 vectors to an Arrow binary array (None gives null)."""
    lengths = np.array([0 if r is None else len(r) for r in rows], dtype=np.int32)
    offsets = np.zeros(len(rows) + 1, dtype=np.int32)
    np.cumsum(lengths, out=offsets[1:])
    parts = [r for r in rows if r is not None and len(r)]
    data = np.concatenate(parts).astype(np.uint8) if parts else np.zeros(0, np.uint8)
    validity = np.packbits(np.array([r is not None for r in rows], dtype=bool), bitorder="little")
    buffers = [pa.py_buffer(validity), pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(rows), buffers)


# ---------------------------------------------------------------------------
# Masked pair statistics for normalised cross-correlation
# ---------------------------------------------------------------------------


def pair_masks(a: np.ndarray, b: np.ndarray, mask: str) -> tuple[np.ndarray, np.ndarray]:
    """Validity masks of the lower (a) and upper (b) images of a pair.

    ``mask='b'``: a is valid when not NaN; b when not NaN and >= 1e-8 (the classic,
    asymmetric rule).  ``mask='both'``: both need not-NaN and >= 1e-8.
    """
    with np.errstate(invalid="ignore"):
        mb = ~np.isnan(b) & (b >= MIN_VALID)
        if mask == "both":
            ma = ~np.isnan(a) & (a >= MIN_VALID)
        elif mask == "b":
            ma = ~np.isnan(a)
        else:
            raise ValueError(f"unknown mask rule {mask!r}")
    return ma, mb


def block_statistics(a: np.ndarray, b: np.ndarray, mask: str = "b") -> dict[str, np.ndarray]:
    """The six additive statistics for every (row of a, row of b) pair by masked matrix products.

    n = Ma.Mb', Sa = A.Mb', Saa = A^2.Mb', Sb = Ma.B', Sbb = Ma.(B^2)', Sab = A.B' where
    A and B are zero outside their masks.
    """
    ma, mb = pair_masks(a, b, mask)
    fa, fb = ma.astype(np.float64), mb.astype(np.float64)
    za = np.where(ma, a, 0.0)
    zb = np.where(mb, b, 0.0)
    return {
        "n": np.rint(fa @ fb.T).astype(np.int64),
        "sa": za @ fb.T,
        "saa": (za * za) @ fb.T,
        "sb": fa @ zb.T,
        "sbb": fa @ (zb * zb).T,
        "sab": za @ zb.T,
    }


def listed_statistics(pixels: np.ndarray, left: np.ndarray, right: np.ndarray) -> list[np.ndarray]:
    """n, Sa, Saa, Sb, Sbb and Sab, as in ``block_statistics``, only for the pairs of rows ``left`` and ``right`` of ``pixels``.

    Two images without missing pixels share only Sab; their other sums are taken once for each image.
    """
    with np.errstate(invalid="ignore"):
        whole = (pixels >= MIN_VALID).all(axis=1)
    total, squares = pixels.sum(axis=1), np.einsum("ij,ij->i", pixels, pixels)
    sums = [np.full(len(left), float(pixels.shape[1])), total[left], squares[left], total[right], squares[right], np.zeros(len(left))]
    plain = whole[left] & whole[right]
    step = max(1, LISTED_PIXELS // max(1, pixels.shape[1]))
    for rows in (np.flatnonzero(plain), np.flatnonzero(~plain)):
        for at in (rows[k:k + step] for k in range(0, len(rows), step)):
            a, b = pixels[left[at]], pixels[right[at]]
            if not plain[at[0]]:
                ma, mb = pair_masks(a, b, "b")
                both = ma & mb
                a, b = np.where(both, a, 0.0), np.where(both, b, 0.0)
                for s, found in zip(sums, (both.sum(axis=1), a.sum(axis=1), np.einsum("ij,ij->i", a, a), b.sum(axis=1), np.einsum("ij,ij->i", b, b))):
                    s[at] = found
            sums[5][at] = np.einsum("ij,ij->i", a, b)
    return sums
