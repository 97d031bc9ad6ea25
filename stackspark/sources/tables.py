"""Readers for the landed Parquet tables.

Every reader selects only the columns the library uses so that Parquet column
pruning keeps pixel payloads out of scans that work on ids alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

STACK_COLUMNS = ["stack_id", "stack_name", "width", "height", "bit_depth", "scans_per_section", "name_pattern", "created_at"]
IMAGE_COLUMNS = ["image_id", "stack_id", "slice_index", "path", "width", "height", "pixels", "acquired_at", "ingested_at"]
MANIFEST_COLUMNS = ["manifest_id", "stack_id", "body", "uploaded_at"]
TRANSFORM_COLUMNS = ["line_id", "stack_id", "slice_index", "line", "loaded_at"]
REQUEST_COLUMNS = [
    "request_id", "stack_id", "job", "range_len", "level", "k", "scans_per_section", "from_manifest", "requested_at",
]


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one Parquet table ``<root>/<name>.parquet``."""
    return spark.read.parquet(table_path(root, name))


def read_stacks(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "stacks").select(*STACK_COLUMNS)


def read_images(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "images").select(*IMAGE_COLUMNS)


def read_manifests(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "manifests").select(*MANIFEST_COLUMNS)


def read_transform_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "transform_lines").select(*TRANSFORM_COLUMNS)


def read_job_requests(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "job_requests").select(*REQUEST_COLUMNS)
