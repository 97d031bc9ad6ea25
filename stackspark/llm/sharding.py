"""Contiguous shards of nearly equal bytes, from global prefix sums."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stackspark.operators.common import materialize


def balanced_shards(rows: DataFrame, size: Column, order: list[Column], keep: dict[str, Column], shards: int) -> DataFrame:
    """Cut ``rows``, taken in ``order``, into ``shards`` contiguous runs of nearly equal total ``size``.

    Rows are range-partitioned by ``order``.  The totals of the partitions (one row each)
    give every partition its global offset, and a running sum inside each partition gives
    every row its place in the whole.  A row goes to the shard that holds its middle byte,
    so a cut is off its target by half a row at most.

    Returns the ``keep`` columns (name to expression), ``size`` (long), ``shard`` (0 to
    shards - 1) and ``slot`` (position in the shard, gapless from 0).  Other input columns
    are not carried, so their names cannot clash.

    Null sizes count as 0.  Null keys come first; rows that tie in ``order`` are told apart by their
    position in the input.  If all sizes are 0, every row goes to shard 0.  A row larger
    than a shard's share can leave shards empty.  An empty table gives an empty result.

    Only the sizes and keys are shuffled.  They are written once under the session's
    checkpoint folder, because range bounds come from a sample and must not be drawn twice.
    """
    keys = [f"_key{i}" for i in range(len(order))] + ["_input"]
    light = rows.select(
        *[c.alias(n) for n, c in keep.items()],
        F.coalesce(size.cast("long"), F.lit(0)).alias("size"),
        *[c.alias(k) for k, c in zip(keys, order)],
        F.monotonically_increasing_id().alias("_input"),
    )
    placed = materialize(light.repartitionByRange(*keys).withColumn("_part", F.spark_partition_id()))

    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    offsets = (
        placed.groupBy("_part").agg(F.sum("size").alias("_size"), F.count("*").alias("_rows"))
        .select(
            "_part",
            F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_size_before"),
            F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_rows_before"),
            F.sum("_size").over(everything).alias("_total"),
        )
    )
    inside = Window.partitionBy("_part").orderBy(*keys)
    before = F.col("_size_before") + F.coalesce(F.sum("size").over(inside.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    # One row for each shuffle partition: small enough to broadcast at any input size.
    cut = (
        placed.join(F.broadcast(offsets), "_part")
        .withColumn("_before", before)
        .withColumn("_row", F.col("_rows_before") + F.row_number().over(inside) - 1)
        .withColumn("shard", F.when(F.col("_total") == 0, 0).otherwise(
            F.least(F.lit(shards - 1), F.expr(f"((2 * _before + size) * {shards}) div (2 * _total)"))).cast("int"))
    )
    firsts = (
        cut.groupBy("shard").agg(F.count("*").alias("_n"))
        .select("shard", F.coalesce(F.sum("_n").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_first"))
    )
    return cut.join(F.broadcast(firsts), "shard").select(*keep, "size", "shard", (F.col("_row") - F.col("_first")).alias("slot"))
