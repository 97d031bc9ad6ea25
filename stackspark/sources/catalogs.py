"""Image catalogs: (image_id = index, path) from an integer range, a name pattern or a manifest."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stackspark.operators.coords import spread_range
from stackspark.operators.validate import first_per_key, latest_first


def int_range(bounds: DataFrame, start: int) -> DataFrame:
    """One row ``image_id`` per integer in [start, stop) of each row of ``bounds`` (column ``stop``)."""
    return spread_range(bounds.select("stop"), F.lit(start), F.col("stop"), "image_id").select("image_id")


def fill_pattern(pattern: F.Column, index: F.Column) -> F.Column:
    """A printf-style name pattern with one integer placeholder filled with ``index``."""
    return F.call_function("format_string", pattern, index.cast("long"))


def catalog_from_pattern(stacks: DataFrame, lo: int, hi: int) -> DataFrame:
    """(stack_id, image_id, path) for every stack row and index in [lo, hi)."""
    rows = spread_range(stacks.select("stack_id", "name_pattern"), F.lit(lo), F.lit(hi), "image_id")
    return rows.select("stack_id", "image_id", fill_pattern(F.col("name_pattern"), F.col("image_id")).alias("path"))


def manifest_tokens(manifests: DataFrame) -> DataFrame:
    """(manifest_id, stack_id, uploaded_at, position, name, n_tokens): one row per white-space separated token."""
    body = F.regexp_replace("body", r"^\s+|\s+$", "")
    tokens = F.when(body == "", F.array().cast("array<string>")).otherwise(F.split(body, r"\s+", -1))
    with_tokens = manifests.select("manifest_id", "stack_id", "uploaded_at", tokens.alias("_tokens"))
    exploded = with_tokens.select(
        "manifest_id", "stack_id", "uploaded_at",
        F.size("_tokens").cast("long").alias("n_tokens"),
        F.posexplode("_tokens").alias("position", "name"),
    )
    return exploded.withColumn("position", F.col("position").cast("long"))


def slice_tokens(tokens: DataFrame, start: int = 0, stop: int | None = None) -> DataFrame:
    """Keep positions in [min(start, len), min(stop, len)) and re-base them to 0."""
    length = F.col("n_tokens")
    lo = F.least(F.lit(start).cast("long"), length)
    hi = length if stop is None else F.least(F.lit(stop).cast("long"), length)
    kept = tokens.where((F.col("position") >= lo) & (F.col("position") < hi))
    return kept.withColumn("position", F.col("position") - lo)


def in_latest_manifest(images: DataFrame, manifests: DataFrame) -> DataFrame:
    """``images`` with ``listed``: whether the latest manifest of their stack names their path."""
    names = manifest_tokens(latest_manifests(manifests)).select("stack_id", F.col("name").alias("path")).distinct()
    joined = images.join(names.withColumn("_named", F.lit(True)), ["stack_id", "path"], "left")
    return joined.select(*images.columns, F.col("_named").isNotNull().alias("listed"))


def by_path(images: DataFrame) -> DataFrame:
    """One image for each (stack_id, path), which several slices can carry: the latest acquired, then the highest image_id."""
    return first_per_key(images, ["stack_id", "path"], latest_first())


def latest_manifests(manifests: DataFrame) -> DataFrame:
    """Per stack the manifest with the latest ``uploaded_at``, tie highest ``manifest_id``."""
    w = Window.partitionBy("stack_id").orderBy(F.col("uploaded_at").desc(), F.col("manifest_id").desc())
    return manifests.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")
