"""Streaming upsert of transform lines into the stored coordinate table.

Each micro-batch is parsed; unparsable lines go to the quarantine under a folder
named by the batch id (overwritten when Spark replays that batch after a
failure, so a replay adds nothing twice), and the parsed lines are merged into
the coordinate table (partitioned by stack, only touched stacks rewritten): per slice the latest ``loaded_at`` (tie highest
``line_id``) wins, which makes the merge idempotent.  The query's checkpoint
records which batches are done, so a restart resumes after the last one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stackspark.operators import coords as C
from stackspark.plans import jobs as J
from stackspark.sources import sinks as S


def merge_batch(table: str, quarantine_path: str):
    """The ``foreachBatch`` function that merges one batch of lines into ``table``."""

    def run(batch: DataFrame, batch_id: int) -> None:
        parsed = C.parse_transforms(batch).persist()
        try:
            bad = parsed.where(F.col("reason").isNotNull()).select("line_id", "stack_id", "slice_index", "line", "reason")
            S.write_table(bad, f"{quarantine_path}/batch={batch_id}")
            fresh = parsed.where(F.col("reason").isNull()).select(*J.COORD_STORE_COLUMNS)
            J.merge_coords(table, fresh)
        finally:
            parsed.unpersist()

    return run


def transform_upsert_stream(
    stream: DataFrame, table: str, quarantine_path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Start the query that keeps ``table`` equal to the latest parsed line per slice."""
    writer = stream.writeStream.foreachBatch(merge_batch(table, quarantine_path)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_coords(spark, table: str) -> DataFrame | None:
    """The latest committed version of the coordinate table, as (stack_id, slice_index, coord, line_id)."""
    stored = J.read_merged(spark, table, J.COORD_STORE_SCHEMA)
    return None if stored is None else stored.select("stack_id", "slice_index", "coord", "line_id")
