"""Landing rules for raw image rows: validation, de-duplication and the current image per slice.

Raw deliveries contain exact re-deliveries (same ``image_id``, identical rows),
re-acquisitions (new ``image_id`` for the same stack slice, later ``acquired_at``)
and broken rows.  These operators turn them into

* a validation reason per row (``with_reason``),
* the clean table: one row per distinct good ``image_id`` (``clean_images``),
* the quarantine: one row per distinct bad ``image_id`` with its first reason,
* the current image per (stack, slice): latest acquisition wins (``current_images``).

All rules are column expressions evaluated next to the scan.  Spark broadcasts the stack table
while it is below its own size threshold, so the pixel payload does not shuffle for it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stackspark.operators.pixels import pack

# Reasons an image row is rejected, in the order they are tested.
REASONS = ("unknown_stack", "null_pixels", "length_mismatch", "header_mismatch", "out_of_range")

IMAGE_COLUMNS = ["image_id", "stack_id", "slice_index", "path", "width", "height", "pixels", "acquired_at", "ingested_at"]


def stack_dims(stacks: DataFrame) -> DataFrame:
    """The per-stack fields validation needs, renamed so they never clash with image columns."""
    return stacks.select(
        "stack_id",
        F.col("width").alias("_stack_width"),
        F.col("height").alias("_stack_height"),
        F.col("bit_depth").alias("_bit_depth"),
    )


def reason_expr(check_values: bool = True) -> F.Column:
    """First failing rule of a row joined to its stack dims (NULL when the row is good)."""
    max_value = F.pow(F.lit(2.0), F.col("_bit_depth")) - F.lit(1.0)
    out_of_range = F.exists(
        "pixels", lambda v: ~F.isnan(v) & ((v < F.lit(0.0)) | (v.cast("double") > max_value))
    )
    reason = (
        F.when(F.col("_stack_width").isNull(), F.lit("unknown_stack"))
        .when(F.col("pixels").isNull(), F.lit("null_pixels"))
        .when(F.size("pixels") != F.col("width").cast("long") * F.col("height"), F.lit("length_mismatch"))
        .when(
            (F.col("width") != F.col("_stack_width")) | (F.col("height") != F.col("_stack_height")),
            F.lit("header_mismatch"),
        )
    )
    return reason.when(out_of_range, F.lit("out_of_range")) if check_values else reason


def with_reason(images: DataFrame, stacks: DataFrame, check_values: bool = True) -> DataFrame:
    """Image rows with a ``reason`` column: NULL for good rows, else the first rule broken.

    Without ``check_values`` pixels may lie outside the stack's value range.
    """
    dims = stack_dims(stacks)
    joined = images.join(dims, "stack_id", "left")
    return joined.withColumn("reason", reason_expr(check_values)).drop("_stack_width", "_stack_height", "_bit_depth")


def good_images(images: DataFrame, stacks: DataFrame, check_values: bool = True) -> DataFrame:
    """Good image rows (re-deliveries still repeated)."""
    return with_reason(images, stacks, check_values).where(F.col("reason").isNull()).drop("reason")


def first_per_key(df: DataFrame, keys: list[str], order: list[F.Column]) -> DataFrame:
    """Keep the first row per key under ``order``.

    Planned as a window ``row_number() = 1``, which Spark turns into a partial
    per-partition group limit before the shuffle, so only candidate winners move.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def clean_images(images: DataFrame, stacks: DataFrame) -> DataFrame:
    """One row per distinct good ``image_id`` with its columns unchanged."""
    good = good_images(images, stacks)
    return first_per_key(good, ["image_id"], [F.col("ingested_at").asc()]).select(*IMAGE_COLUMNS)


def quarantine(images: DataFrame, stacks: DataFrame, check_values: bool = True) -> DataFrame:
    """One row per distinct bad ``image_id``: its stack and the first rule it breaks."""
    bad = with_reason(images, stacks, check_values).where(F.col("reason").isNotNull())
    return bad.select("image_id", "stack_id", "reason").dropDuplicates(["image_id"])


def latest_first() -> list[F.Column]:
    """Order of versions of one slice: latest ``acquired_at`` first (NULL oldest), then highest id."""
    return [F.col("acquired_at").desc_nulls_last(), F.col("image_id").desc()]


def current_images(
    images: DataFrame, stacks: DataFrame, with_versions: bool = False, check_values: bool = True, packed: bool = False
) -> DataFrame:
    """The current image per (stack_id, slice_index) among good rows.

    ``with_versions`` adds the number of distinct good image ids of the slice; it is
    computed in the same window, so it costs no second scan but ships all versions.  With ``packed``
    the pixels are compressed (``pixels.pack``) before the images are shuffled, and stay so.
    """
    good = good_images(images, stacks, check_values)
    if packed:
        good = pack(good)
    if not with_versions:
        return first_per_key(good, ["stack_id", "slice_index"], latest_first())
    by_slice = Window.partitionBy("stack_id", "slice_index")
    ranked = good.withColumn("_rn", F.row_number().over(by_slice.orderBy(*latest_first()))).withColumn(
        "versions", F.size(F.collect_set("image_id").over(by_slice)).cast("bigint")
    )
    return ranked.where(F.col("_rn") == 1).drop("_rn")


def shape_check(images: DataFrame, stacks: DataFrame) -> DataFrame:
    """Validation report: one row per distinct bad image id with the first reason that applies."""
    return quarantine(images, stacks)
