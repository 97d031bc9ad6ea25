"""Image sinks: 8-bit images written as Parquet rows under a name pattern, counted after commit.

Each image is one row ``(id, path, width, height, data BINARY)``; ``path`` is the
name the image would have as a file.  Spark's commit protocol makes a write
visible only when the whole job commits, so a count read back from the written
table is the number of images committed, not attempted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stackspark.sources.catalogs import fill_pattern


def write_table(
    df: DataFrame, path: str, partition_by: list[str] | None = None, mode: str = "overwrite", dealt: bool = False
) -> None:
    """Write ``df`` as Parquet.

    Rows are first dealt out by the partition columns, so that a task writes to few folders; Spark splits a large
    folder over several tasks and lets one task write many small ones.  Rows that are ``dealt`` in this way already aren't moved again.
    """
    if partition_by:
        rows = df if dealt else df.hint("rebalance", *partition_by)
        rows.write.mode(mode).partitionBy(*partition_by).parquet(path)
    else:
        df.write.mode(mode).parquet(path)


def read_back(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read a written table and restore the column order (partition columns come last on read)."""
    return spark.read.parquet(path).select(*columns)


def with_paths(images: DataFrame, pattern: str, index: str, out: str = "path") -> DataFrame:
    return images.withColumn(out, fill_pattern(F.lit(pattern), F.col(index)))


def write_images(images: DataFrame, pattern: str, out_dir: str, index: str = "image_id") -> tuple[DataFrame, int]:
    """Write rows ``(index, path, width, height, data)``; return the committed table and its row count.

    ``images`` must already carry ``data`` (see ``pixels.encode_uint8``).
    """
    rows = with_paths(images, pattern, index).select(index, "path", "width", "height", "data")
    write_table(rows, out_dir)
    committed = read_back(images.sparkSession, out_dir, rows.columns)
    return committed, committed.count()


def committed_parts(spark: SparkSession, root: str) -> list[str]:
    """Sub-folders of ``root`` whose write job committed (a ``_SUCCESS`` marker is present).

    Uses the Hadoop file system of the session, so it works on any shared store.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    base = jvm.org.apache.hadoop.fs.Path(root)
    fs = base.getFileSystem(conf)
    if not fs.exists(base):
        return []
    parts = []
    for status in fs.listStatus(base):
        if status.isDirectory() and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            parts.append(status.getPath().toString())
    return sorted(parts)
