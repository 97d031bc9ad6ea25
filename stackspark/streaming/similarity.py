"""Streaming NCC of each arriving slice against the slices of its band.

State lives in two append-only logs under a shared folder, one sub-folder per
micro-batch (``batch=<id>``, written with overwrite, so a batch that Spark
replays after a failure replaces its own output and nothing else):

* ``slices``: the slices whose current image changed in that batch, with pixels;
  the current image of a slice is its latest entry (latest acquisition wins);
* ``scores``: NCC of every in-band pair touching a changed slice, computed
  against the current images of its neighbours; the score of a pair is its
  latest entry, so a re-acquisition replaces the scores of its pairs.

A batch reads only the state of earlier batches, restricted to the stacks and
band neighbourhoods it touches, and writes work proportional to what changed.

Which entries still hold is told by a short list: the slices that have changed again after
their first entry.  So neither stored images nor scores are shuffled to find the latest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stackspark.operators import ncc as N
from stackspark.operators import validate as V
from stackspark.operators.common import materialize
from stackspark.operators.pixels import pack, replace_value, unpack
from stackspark.sources import sinks as S

SLICE_COLUMNS = ["stack_id", "slice_index", "image_id", "acquired_at", "width", "height", "pixels"]
# Schemas of the two logs as read back (stack_id is a partition folder of the slice log).
SLICE_LOG_SCHEMA = (
    "slice_index INT, image_id BIGINT, acquired_at TIMESTAMP, width INT, height INT, "
    "pixels ARRAY<FLOAT>, _batch INT, stack_id BIGINT"
)
SCORE_LOG_SCHEMA = "stack_id BIGINT, i BIGINT, j BIGINT, n BIGINT, ncc DOUBLE, _batch INT"


def _earlier_batches(spark: SparkSession, log: str, batch_id: int) -> list[str]:
    parts = S.committed_parts(spark, log)
    return [p for p in parts if p.rsplit("/", 1)[-1].startswith("batch=") and int(p.rsplit("=", 1)[-1]) < batch_id]


def _slice_log(spark: SparkSession, state: str, before: int) -> DataFrame | None:
    """All entries of the slice log from batches before ``before``, None if there are none."""
    parts = _earlier_batches(spark, f"{state}/slices", before)
    if not parts:
        return None
    return spark.read.schema(SLICE_LOG_SCHEMA).option("basePath", f"{state}/slices").parquet(*parts)


def _changed_again(log: DataFrame) -> DataFrame:
    """(stack_id, slice_index, last): the last batch of each slice with several entries in the slice log."""
    entries = log.groupBy("stack_id", "slice_index").agg(F.count(F.lit(1)).alias("entries"), F.max("_batch").alias("last"))
    return materialize(entries.where("entries > 1").drop("entries"))


def _still_valid(rows: DataFrame, again: DataFrame, *indexes: str) -> DataFrame:
    """The rows that are not from before the last change of a slice named in their columns ``indexes``."""
    for index in indexes:
        last = again.select("stack_id", F.col("slice_index").alias(index), "last")
        rows = rows.join(last, ["stack_id", index], "left").where(F.col("last").isNull() | (F.col("_batch") >= F.col("last"))).drop("last")
    return rows


def scores(spark: SparkSession, state: str) -> DataFrame:
    """(stack_id, i, j, n, ncc): the latest score of every pair scored so far."""
    parts = _earlier_batches(spark, f"{state}/scores", 1 << 62)
    log = spark.read.schema(SCORE_LOG_SCHEMA).option("basePath", f"{state}/scores").parquet(*parts)
    scored = max(int(p.rsplit("=", 1)[-1]) for p in parts)  # a later batch may have changed slices and not written its scores yet
    latest = _still_valid(log, _changed_again(_slice_log(spark, state, scored + 1)), "i", "j")
    return latest.select(F.col("stack_id").cast("bigint"), F.col("i").cast("int"), F.col("j").cast("int"), "n", "ncc")


def _changes(incoming: DataFrame, log: DataFrame | None) -> DataFrame:
    """The incoming slices that are new or replace the stored image of their slice."""
    if log is None:
        return incoming
    stored = V.first_per_key(log.select("stack_id", "slice_index", "image_id", "acquired_at"), ["stack_id", "slice_index"], V.latest_first())
    old = stored.select("stack_id", "slice_index", F.col("image_id").alias("_id"), F.col("acquired_at").alias("_at"), F.lit(True).alias("_stored"))
    later = F.when(F.col("acquired_at").eqNullSafe(F.col("_at")), F.col("image_id") > F.col("_id")).otherwise(
        F.col("acquired_at").isNotNull() & (F.col("_at").isNull() | (F.col("acquired_at") > F.col("_at"))))
    replaces = F.col("_stored").isNull() | (later & (F.col("image_id") != F.col("_id")))
    return incoming.join(old, ["stack_id", "slice_index"], "left").where(replaces).select(*incoming.columns)


def _update(stacks: DataFrame, state: str, band: int):
    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        good = pack(V.good_images(batch, stacks).select(*SLICE_COLUMNS))
        incoming = V.first_per_key(good, ["stack_id", "slice_index"], V.latest_first())
        changed = _changes(incoming, _slice_log(spark, state, batch_id)).withColumn("_batch", F.lit(batch_id).cast("int"))
        dealt = unpack(changed.hint("rebalance", "stack_id"))  # packed while they are moved
        S.write_table(dealt, f"{state}/slices/batch={batch_id}", partition_by=["stack_id"], dealt=True)
        log = _slice_log(spark, state, batch_id + 1)
        # Stretches of a band's length that hold a slice within the band of a changed one, on the same stack.
        stretch = F.floor(F.col("slice_index") / band)
        touched = log.where(F.col("_batch") == batch_id).select("stack_id", stretch.alias("_near")).distinct()
        near = materialize(touched.select("stack_id", F.explode(F.array(*[F.col("_near") + d for d in (-1, 0, 1)])).alias("_near")).distinct())
        current = _still_valid(log, _changed_again(log), "slice_index").withColumn("_near", stretch).join(near, ["stack_id", "_near"], "left_semi")
        prepared = replace_value(current, 0.0, float("nan")).withColumn("_new", F.col("_batch") == batch_id)
        fresh = N.pairwise_ncc(prepared, band, keys=["stack_id"], index="slice_index", new="_new")
        S.write_table(fresh.withColumn("_batch", F.lit(batch_id).cast("int")), f"{state}/scores/batch={batch_id}")

    return run


def neighbor_ncc_stream(
    stream: DataFrame, stacks: DataFrame, state: str, checkpoint: str, band: int, available_now: bool = True
) -> StreamingQuery:
    """Start the query that keeps in-band NCC scores of every stack up to date as images arrive."""
    if band < 2:
        raise ValueError("band must be at least 2")
    writer = stream.writeStream.foreachBatch(_update(stacks, state, band)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
