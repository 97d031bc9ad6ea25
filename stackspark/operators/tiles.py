"""Pixel layouts: fixed-length chunks (tiles) of an image and the long one-row-per-pixel form."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_CHUNK = 65536


def tile(images: DataFrame, chunk_len: int = DEFAULT_CHUNK, id_cols: Sequence[str] = ("image_id",), keep_empty: bool = False) -> DataFrame:
    """One row per image and chunk: elements ``chunk_id*c .. min(len, (chunk_id+1)*c) - 1``.

    Runs as a narrow generator next to the scan; an empty image gives no chunk, or an
    empty chunk 0 with ``keep_empty``.
    """
    if chunk_len < 1:
        raise ValueError("chunk length must be at least 1")
    n_chunks = F.greatest(F.ceil(F.size("pixels") / F.lit(chunk_len)), F.lit(1)).cast("int")
    exploded = images.select(
        *id_cols, "pixels", F.explode(F.sequence(F.lit(0), n_chunks - 1)).alias("chunk_id")
    ).where(F.lit(keep_empty) | (F.size("pixels") > 0))
    return exploded.select(
        *id_cols,
        F.col("chunk_id").cast("int").alias("chunk_id"),
        F.slice("pixels", F.col("chunk_id") * chunk_len + 1, F.lit(chunk_len)).alias("pixels"),
    )


def untile(tiles: DataFrame, id_cols: Sequence[str] = ("image_id",)) -> tuple[DataFrame, DataFrame]:
    """Reassemble chunks in ``chunk_id`` order.

    Returns ``(images, broken)``: ``images`` has one row per id whose chunk ids are
    exactly 0..m-1; ``broken`` lists ids with a missing or repeated chunk and gives
    them no image.  One group holds the chunks of one image only.
    """
    id_cols = list(id_cols)
    grouped = tiles.groupBy(*id_cols).agg(
        F.array_sort(F.collect_list(F.struct("chunk_id", "pixels"))).alias("_chunks"),
        F.count(F.lit(1)).alias("_n"),
        F.countDistinct("chunk_id").alias("_distinct"),
        F.min("chunk_id").alias("_min"),
        F.max("chunk_id").alias("_max"),
    )
    complete = (F.col("_n") == F.col("_distinct")) & (F.col("_min") == 0) & (F.col("_max") == F.col("_n") - 1)
    images = grouped.where(complete).select(
        *id_cols, F.flatten(F.transform("_chunks", lambda c: c["pixels"])).alias("pixels")
    )
    broken = grouped.where(~complete).select(
        *id_cols,
        F.when(F.col("_n") != F.col("_distinct"), F.lit("repeated_chunk")).otherwise(F.lit("missing_chunk")).alias("reason"),
    )
    return images, broken


def pixels_long(images: DataFrame, id_cols: Sequence[str] = ("image_id",)) -> DataFrame:
    """One row per pixel: ``y = index div width``, ``x = index mod width``, value ``v`` (NaN kept)."""
    exploded = images.select(*id_cols, "width", F.posexplode("pixels").alias("_pos", "v"))
    return exploded.select(
        *id_cols,
        (F.col("_pos") / F.col("width")).cast("int").alias("y"),
        (F.col("_pos") % F.col("width")).cast("int").alias("x"),
        "v",
    )
