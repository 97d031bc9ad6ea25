"""Masked normalised cross-correlation (NCC) of image pairs inside an index band.

For a pair (a = lower index, b = upper index) and the valid pixels p (mask rule
below) the six additive statistics are n, Sa, Saa, Sb, Sbb, Sab and

    ncc = (n Sab - Sa Sb) / sqrt(n Saa - Sa^2) / sqrt(n Sbb - Sb^2),

NULL when n = 0 or a variance term is <= 1e-12 of its n*S2 term.

Execution: images are bucketed by index like in ``pairs.band_pairs``; each
image is shuffled once for its bucket and once per lower bucket with an index in its band, and one Arrow
call computes all statistics of a bucket with at most ``TOGETHER`` buckets of its band by six masked matrix
products.  A band over more buckets is split into several calls, each with its own copy of the
lower bucket, so no call grows with the band.  The images are split into chunks of ``tile_len`` pixels first.
A call's chunks follow each other in one sorted partition and are summed there, so only images are shuffled, as
compressed bytes, never pairs, of which there are many more.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from stackspark.functions import kernels
from stackspark.operators.pairs import reach
from stackspark.operators.pixels import pack
from stackspark.operators.tiles import tile

STAT_COLUMNS = ["n", "sa", "saa", "sb", "sbb", "sab"]

CHUNK = 8192        # pixels of each image that are compared in one call
TOGETHER = 3        # buckets of upper images in one call
GROUP_BYTES = 256 * 1024 * 1024  # memory of one call
COPIES = 19         # float64 values that a call holds for each pixel of a bucket: masks, masked pixels and squares of both sides
PIECE = 1 << 17     # pairs that are handed on at once
MIN_BUCKET, MAX_BUCKET = 16, 1024  # indexes in a group; small bands share groups, as a call for each image would cost more than it compares


def ncc_column(prefix: str = "") -> F.Column:
    """NCC from the six statistic columns, NULL when undefined, clamped to [-1, 1]."""
    n, sa, saa, sb, sbb, sab = (F.col(prefix + c) for c in STAT_COLUMNS)
    va = n * saa - sa * sa
    vb = n * sbb - sb * sb
    defined = (n > 0) & (va > F.lit(1e-12) * n * saa) & (vb > F.lit(1e-12) * n * sbb)
    raw = (n * sab - sa * sb) / F.sqrt(va) / F.sqrt(vb)
    return F.when(defined, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), raw)))


def bucket_for(band: int, pixels_per_row: int, block: int | None = None) -> int:
    if block:
        return block
    fit = max(1, GROUP_BYTES // (8 * COPIES * max(1, pixels_per_row)))
    return min(max(band - 1, MIN_BUCKET), MAX_BUCKET, fit)


def sections(batches: Iterator[pa.RecordBatch], names: list[str]) -> Iterator[tuple[tuple, pa.Table]]:
    """(key, rows) for each run of rows that are equal in ``names``; a run may go on in the next batch."""
    key, held = None, []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = list(zip(*(batch.column(n).to_pylist() for n in names)))
        starts = [0] + [r for r in range(1, len(keys)) if keys[r] != keys[r - 1]]
        for start, end in zip(starts, [*starts[1:], len(keys)]):
            if held and keys[start] != key:
                yield key, pa.Table.from_batches(held)
                held = []
            key = keys[start]
            held.append(batch.slice(start, end - start))
    if held:
        yield key, pa.Table.from_batches(held)


class _Sums:
    """The statistics of all pairs of one call, summed over the chunks of its images."""

    def __init__(self, a_idx: np.ndarray, b_idx: np.ndarray, new: np.ndarray | None = None):
        self.a, self.b = np.unique(a_idx), np.unique(b_idx)
        self.stats = None
        self.new = new  # indexes of which each pair must hold one, None for all pairs

    def add(self, a_idx: np.ndarray, b_idx: np.ndarray, found: dict[str, np.ndarray]) -> None:
        whole = np.array_equal(a_idx, self.a) and np.array_equal(b_idx, self.b)
        if self.stats is None:
            self.stats = found if whole else {c: np.zeros((len(self.a), len(self.b)), v.dtype) for c, v in found.items()}
            if whole:
                return
        for c, total in self.stats.items():
            if whole:
                total += found[c]
            else:  # an image is missing from this chunk, or there twice
                np.add.at(total, np.ix_(np.searchsorted(self.a, a_idx), np.searchsorted(self.b, b_idx)), found[c])

    def pairs(self, band: int) -> Iterator[tuple[np.ndarray, np.ndarray, list[np.ndarray]]]:
        """i, j and the statistics of all pairs inside the band, in pieces."""
        wanted = (self.b[None, :] > self.a[:, None]) & (self.b[None, :] - self.a[:, None] < band)
        if self.new is not None:
            wanted &= np.isin(self.a, self.new)[:, None] | np.isin(self.b, self.new)
        ii, jj = np.nonzero(wanted)
        for at in range(0, len(ii), PIECE):
            i, j = ii[at:at + PIECE], jj[at:at + PIECE]
            yield self.a[i], self.b[j], [self.stats[c][i, j] for c in STAT_COLUMNS]


def _stats_kernel(band: int | None, mask: str, keys: list[str], schema: pa.Schema, some_new: bool):
    """Compare the images of each call chunk by chunk; rows come sorted by call and chunk."""

    def scored(key: tuple, sums: _Sums, band_here: int) -> Iterator[pa.RecordBatch]:
        for i, j, stats in sums.pairs(band_here):
            columns = [*([k] * len(i) for k in key[: len(keys)]), i, j, *stats]
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

    def run(batches):
        call, sums, band_here = None, None, band
        for key, table in sections(batches, [*keys, "_g", "_call", "chunk_id"]):
            if len(table.column("_length").drop_null().unique()) > 1:  # null: a failed read
                raise ValueError("images compared with each other differ in pixel count")
            idx = table.column("_idx").to_numpy()
            li, ri = (np.flatnonzero(table.column(c).to_numpy()) for c in ("_left", "_right"))
            if sums is None or key[:-1] != call:
                if sums is not None:
                    yield from scored(call, sums, band_here)
                # Every image has a first chunk, so the first table of a call names all of its images.
                call, sums = key[:-1], _Sums(idx[li], idx[ri], idx[table.column("_new").to_numpy()] if some_new else None)
                if band is None:  # one key group has one band; the rows carry it
                    band_here = int(table.column("_band")[0].as_py())
            pixels = kernels.unpacked(table.column("pixels"))
            sums.add(idx[li], idx[ri], kernels.block_statistics(pixels[li], pixels if len(ri) == len(idx) else pixels[ri], mask))
        if sums is not None:
            yield from scored(call, sums, band_here)

    return run


def pair_statistics(
    images: DataFrame,
    band: int | str,
    keys: Sequence[str] = ("stack_id",),
    index: str = "slice_index",
    mask: str = "b",
    tile_len: int = CHUNK,
    block: int | None = None,
    new: str | None = None,
) -> DataFrame:
    """(keys..., i, j, n, sa, saa, sb, sbb, sab) for every in-band pair of ``images``.

    ``images`` has one row per (keys, index) with a ``pixels`` array; images compared
    with each other must have the same pixel count, else the job fails.  Images are compared
    in chunks of ``tile_len`` pixels, which bounds the memory of a comparison group; the sums of the chunks add up.  ``band`` is a
    number, or the name of a column holding one band per key group (so many
    requests with different bands run as one job).  ``new`` may name a boolean column; pairs of two images that
    are not new are then left out.
    """
    keys = list(keys)
    key_fields = [images.schema[k] for k in keys]
    out_schema = T.StructType(
        [T.StructField(f.name, f.dataType) for f in key_fields]
        + [T.StructField("i", T.LongType()), T.StructField("j", T.LongType()), T.StructField("n", T.LongType())]
        + [T.StructField(c, T.DoubleType()) for c in STAT_COLUMNS[1:]]
    )
    per_group = isinstance(band, str)
    extra = [F.col(band).cast("long").alias("_band")] if per_group else []
    extra += [F.col(new).alias("_new")] if new else []
    base = images.select(*keys, F.col(index).cast("long").alias("_idx"), F.size("pixels").alias("_length"), "pixels", *extra)
    if per_group:
        base = base.where(F.col("_band") > 1)
    elif band <= 1:
        return images.sparkSession.createDataFrame([], out_schema)
    base = tile(base, tile_len, id_cols=[*keys, "_idx", "_length", *(["_band"] if per_group else []), *(["_new"] if new else [])], keep_empty=True)
    base = pack(base)
    if per_group:
        width_col = F.least(F.greatest(F.col("_band") - 1, F.lit(MIN_BUCKET)), F.lit(bucket_for(2**31, tile_len))) if not block else F.lit(block)
        depth_col = F.floor((F.col("_band") - 2) / width_col).cast("long") + 1
    else:
        width_i = bucket_for(band, tile_len, block)
        width_col, depth_col = F.lit(width_i), F.lit(reach(band, width_i))
    # Copies 0 .. depth are upper images of the bucket so many below; those beyond are lower images for the further calls of their own bucket.
    spread = (
        base.withColumn("_copy", F.explode(F.sequence(F.lit(0).cast("long"), depth_col + F.floor(depth_col / TOGETHER))))
        .withColumn("_right", F.col("_copy") <= depth_col)
        .withColumn("_left", ~F.col("_right") | (F.col("_copy") == 0))
        .withColumn("_call", F.when(F.col("_right"), F.floor(F.col("_copy") / TOGETHER)).otherwise(F.col("_copy") - depth_col))
        .withColumn("_g", F.floor(F.col("_idx") / width_col).cast("long") - F.when(F.col("_left"), 0).otherwise(F.col("_copy")))
        .where(F.col("_left") | (F.col("_idx") - (F.col("_g") + 1) * width_col + 1 < (F.col("_band") if per_group else F.lit(band))))
        .drop("_copy")
    )
    calls = [*keys, "_g", "_call"]
    ordered = spread.repartition(*calls).sortWithinPartitions(*calls, "chunk_id", "_idx")
    arrow_schema = pa.schema([(f.name, to_arrow_type(f.dataType)) for f in out_schema])
    return ordered.mapInArrow(_stats_kernel(None if per_group else band, mask, keys, arrow_schema, new is not None), out_schema)


def pairwise_ncc(
    images: DataFrame,
    band: int | str,
    keys: Sequence[str] = ("stack_id",),
    index: str = "slice_index",
    mask: str = "b",
    tile_len: int = CHUNK,
    block: int | None = None,
    new: str | None = None,
) -> DataFrame:
    """(keys..., i, j, n, ncc) for every in-band pair; see ``pair_statistics``."""
    stats = pair_statistics(images, band, keys, index, mask, tile_len, block, new)
    return stats.select(*keys, "i", "j", "n", ncc_column().alias("ncc"))
