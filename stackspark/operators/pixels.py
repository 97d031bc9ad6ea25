"""Per-image pixel transforms: value replacement, pyramid downsampling and 8-bit conversion.

Light element-wise maps stay Spark column expressions; block means and byte
encoding run as vectorised numpy over Arrow batches (``mapInArrow``), one pass
per partition with no shuffle.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stackspark.functions import kernels


def replace_value(images: DataFrame, value: float, replacement: float, column: str = "pixels") -> DataFrame:
    """Replace every element exactly equal to ``value`` by ``replacement``.

    0.0 and -0.0 are equal; NaN equals nothing, so ``value = NaN`` changes no pixel
    (Spark's own ``=`` would treat NaN as equal to NaN, hence the explicit test).
    """
    if value != value:
        return images
    target = F.lit(float(value)).cast("float")
    repl = F.lit(float(replacement)).cast("float")
    return images.withColumn(
        column, F.transform(column, lambda v: F.when(~F.isnan(v) & (v == target), repl).otherwise(v))
    )


def to_uint8_column(column: str = "pixels") -> F.Column:
    """ARRAY<INT> of 8-bit values: NaN or NULL -> 0, else floor(clamp(v, 0, 255) + 0.5)."""
    return F.transform(
        column,
        lambda v: F.when(v.isNull() | F.isnan(v), F.lit(0)).otherwise(
            F.floor(F.least(F.greatest(v.cast("double"), F.lit(0.0)), F.lit(255.0)) + F.lit(0.5)).cast("int")
        ),
    )


def _replace_fields(schema: T.StructType, new: dict[str, T.DataType]) -> T.StructType:
    fields = [T.StructField(f.name, new.get(f.name, f.dataType), True) for f in schema.fields]
    for name, dtype in new.items():
        if name not in schema.names:
            fields.append(T.StructField(name, dtype, True))
    return T.StructType(fields)


def _batch_columns(batch: pa.RecordBatch, updates: dict[str, pa.Array], names: list[str]) -> pa.RecordBatch:
    arrays = [updates[n] if n in updates else batch.column(n) for n in names]
    return pa.RecordBatch.from_arrays(arrays, names=names)


def downsample(images: DataFrame, level: int | str, encode: bool = False) -> DataFrame:
    """Pyramid-downsample ``pixels`` by 2^level (block mean, odd edges cropped, NaN-propagating).

    ``level`` is a number, or the name of an integer column giving each row its own
    level (values 0..62).  Updates ``width``, ``height`` and ``pixels``; with
    ``encode=True`` also adds ``data BINARY``: the 8-bit bytes of the result
    (NaN -> 0, clamp, round half up).
    """
    if isinstance(level, int) and level < 0:
        raise ValueError("level must be >= 0")
    new_types: dict[str, T.DataType] = {
        "width": T.IntegerType(),
        "height": T.IntegerType(),
        "pixels": T.ArrayType(T.FloatType()),
    }
    if encode:
        new_types["data"] = T.BinaryType()
    out_schema = _replace_fields(images.schema, new_types)
    names = out_schema.names

    def run(batches):
        for batch in kernels.in_pieces(batches):
            widths = batch.column("width").to_numpy(zero_copy_only=False)
            heights = batch.column("height").to_numpy(zero_copy_only=False)
            lv = level if isinstance(level, int) else batch.column(level).to_numpy(zero_copy_only=False)
            w, h, rows = kernels.downsample_arrays(widths, heights, batch.column("pixels"), lv)
            updates = {
                "width": pa.array(w, pa.int32()),
                "height": pa.array(h, pa.int32()),
                "pixels": kernels.float_list_array(rows),
            }
            if encode:
                updates["data"] = kernels.binary_array([None if r is None else kernels.to_uint8(r) for r in rows])
            yield _batch_columns(batch, updates, names)

    return images.mapInArrow(run, out_schema)


def encode_uint8(images: DataFrame, column: str = "pixels", out: str = "data") -> DataFrame:
    """Add ``out BINARY``: row-major 8-bit bytes of ``column`` (NaN or NULL elements -> 0)."""
    out_schema = _replace_fields(images.schema, {out: T.BinaryType()})
    names = out_schema.names

    def run(batches):
        for batch in kernels.in_pieces(batches, column):
            arr = batch.column(column)
            starts, lengths, values = kernels.list_values(arr)
            valid = arr.is_valid().to_numpy(zero_copy_only=False)
            flat = kernels.to_uint8(values)
            rows = [flat[s : s + n] if ok else None for s, n, ok in zip(starts, lengths, valid)]
            yield _batch_columns(batch, {out: kernels.binary_array(rows)}, names)

    return images.mapInArrow(run, out_schema)


def pack(images: DataFrame, column: str = "pixels") -> DataFrame:
    """``column`` as compressed bytes, so that shuffles and sorts of images move and hold less; ``kernels.unpacked`` undoes it without loss.

    Images that are packed already stay as they are.
    """
    if isinstance(images.schema[column].dataType, T.BinaryType):
        return images
    out_schema = _replace_fields(images.schema, {column: T.BinaryType()})
    names = out_schema.names

    def run(batches):
        for batch in kernels.in_pieces(batches, column):
            yield _batch_columns(batch, {column: kernels.packed(batch.column(column))}, names)

    return images.mapInArrow(run, out_schema)


def unpack(images: DataFrame, column: str = "pixels") -> DataFrame:
    """Undo ``pack``: ``column`` as an array of floats, in which a null element has become NaN."""
    out_schema = _replace_fields(images.schema, {column: T.ArrayType(T.FloatType())})
    names = out_schema.names

    def run(batches):
        for batch in batches:
            at, rows, held = 0, [], 0
            for i in range(batch.num_rows):
                row = batch.column(column).slice(i, 1)
                rows.append(None if row.null_count else kernels.unpacked(row)[0].astype(np.float32))
                held += 0 if rows[-1] is None else len(rows[-1])
                if held >= kernels.PIECE_PIXELS or i == batch.num_rows - 1:
                    yield _batch_columns(batch.slice(at, len(rows)), {column: kernels.float_list_array(rows)}, names)
                    at, rows, held = i + 1, [], 0

    return images.mapInArrow(run, out_schema)


def pyramid(images: DataFrame, levels: int) -> DataFrame:
    """All levels 1..levels in one job: each row is copied per level and downsampled directly.

    Rows whose sides would become 0 are dropped.  A block mean at level l equals l
    successive 2x2 means, so each level is computed from the source in one step.
    """
    if levels < 1:
        raise ValueError("levels must be >= 1")
    spread = images.withColumn("level", F.explode(F.sequence(F.lit(1), F.lit(levels))))
    spread = spread.where((F.expr("width >> level") >= 1) & (F.expr("height >> level") >= 1))
    out_schema = _replace_fields(
        spread.schema,
        {"width": T.IntegerType(), "height": T.IntegerType(), "pixels": T.ArrayType(T.FloatType())},
    )
    names = out_schema.names

    def run(batches):
        for batch in kernels.in_pieces(batches):
            lv = batch.column("level").to_numpy(zero_copy_only=False)
            widths = batch.column("width").to_numpy(zero_copy_only=False)
            heights = batch.column("height").to_numpy(zero_copy_only=False)
            n = len(lv)
            w_out = np.zeros(n, np.int32)
            h_out = np.zeros(n, np.int32)
            rows: list[np.ndarray | None] = [None] * n
            pixels = batch.column("pixels")
            for level in np.unique(lv):
                sel = np.nonzero(lv == level)[0]
                sub = pixels.take(pa.array(sel))
                w, h, r = kernels.downsample_arrays(widths[sel], heights[sel], sub, int(level))
                for k, pos in enumerate(sel):
                    w_out[pos], h_out[pos], rows[pos] = w[k], h[k], r[k]
            updates = {
                "width": pa.array(w_out, pa.int32()),
                "height": pa.array(h_out, pa.int32()),
                "pixels": kernels.float_list_array(rows),
            }
            yield _batch_columns(batch, updates, names)

    return spread.mapInArrow(run, out_schema)


def image_stats(images: DataFrame) -> DataFrame:
    """Per image: array length, expected length, NaN and zero counts, mean/min/max over non-NaN pixels."""
    finite = F.filter("pixels", lambda v: ~F.isnan(v))
    n_valid = F.size(finite)
    return images.select(
        "image_id",
        "stack_id",
        F.size("pixels").cast("long").alias("n_pixels"),
        (F.col("width").cast("long") * F.col("height")).alias("expected"),
        F.size(F.filter("pixels", lambda v: F.isnan(v))).cast("long").alias("n_nan"),
        F.size(F.filter("pixels", lambda v: v == F.lit(0.0))).cast("long").alias("n_zero"),
        F.when(
            n_valid > 0,
            F.aggregate(finite, F.lit(0.0).cast("double"), lambda acc, v: acc + v.cast("double")) / n_valid,
        ).alias("mean"),
        F.array_min(finite).alias("min"),
        F.array_max(finite).alias("max"),
    )
