"""Mix sources to target weights with a low-discrepancy schedule of equal-token blocks."""

from __future__ import annotations

from math import gcd, sqrt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stackspark.operators.common import materialize

CHUNKS_BITS = 12  # each source's shuffled stream is summed in 2^12 pieces
SLOTS_PER_TASK_ROW = 4096


def source_targets(sizes: DataFrame, weights: list[int], most_repeats: int) -> DataFrame:
    """Share the total of all sizes among sources by weight, at most ``most_repeats`` times each source's size.

    ``sizes`` has one row (source, source_size) for each source.  Sources in code-point order,
    null last, take the weights in turn.  What a full source cannot take is shared again
    by weight among the others.  The level of that sharing is the largest ratio of what
    remains to the weights that remain when sources fill up in order of size / weight.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_room = Window.orderBy("_room", "source_no")
    numbered = (
        sizes.withColumn("source_no", F.row_number().over(by_name) - 1)
        .withColumn("_weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), F.col("source_no") % len(weights) + 1))
        .withColumn("_cap", F.col("source_size") * float(most_repeats))
        .withColumn("_room", F.col("_cap") / F.col("_weight"))
    )
    rest = by_room.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    whole = by_room.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    full = F.coalesce(F.sum("_cap").over(by_room.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    level = (F.sum("source_size").over(whole) - full) / F.sum("_weight").over(rest)
    return (
        numbered.withColumn("_level", level)
        .withColumn("_level", F.max("_level").over(whole))
        .select("source", "source_no", "source_size", F.least("_cap", F.col("_level") * F.col("_weight")).alias("target"))
    )


def golden_step(slots: int) -> int:
    """The step nearest to ``slots`` / golden ratio that visits every one of ``slots`` points."""
    step = max(1, round(slots * (sqrt(5) - 1) / 2))
    while gcd(step, slots) != 1:
        step += 1
    return step


def mix(docs: DataFrame, source: Column, size: Column, keep: dict[str, Column], weights: list[int],
        block_tokens: int = 1000, least_blocks: int = 256, most_repeats: int = 3, shuffled_by: list[Column] | None = None) -> tuple[DataFrame, DataFrame]:
    """Schedule the documents of all sources so that each source gets its target share of tokens.

    Each source's documents are shuffled (by a hash of ``shuffled_by``, else of the ``keep`` columns, so reruns agree) into one stream of
    tokens and cut into blocks of ``block_tokens`` (only the last is shorter); small sources are cut
    into at least ``least_blocks`` shorter ones, so that their share is met as closely.  Slot i of the mix has the
    golden-ratio point ``i * step mod slots``.  The source whose interval of cumulative
    weights holds the point gets the slot, and the point's place in that interval is the
    slot's rank in its source.  As the points visit every value once, each source gets exactly its number
    of slots, evenly spread, and slot numbers follow from ranks by the inverse step: no slot is
    looked up in a table of intervals.  Rank r takes block r modulo the source's number of blocks, so a
    source is repeated at most ``most_repeats`` times.

    Returns two frames.  The first has one row for each input row: ``row`` (its unique number), the ``keep``
    columns, ``size``, ``source_size`` and ``target``.  The second is the mix: ``slot``,
    ``row``, ``pass`` (0 for the first use of the block), ``first`` (the first token taken from the document) and
    ``taken`` (tokens).  Documents of size 0 are in no slot.

    A null source is a source; null sizes count as 0; repeated rows are separate documents; an empty
    table gives two empty frames.  Only keys and sizes are shuffled, never texts.
    """
    kept = {f"_keep{i}": n for i, n in enumerate(keep)}
    rows = materialize(docs.select(
        *[keep[n].alias(k) for k, n in kept.items()], source.alias("source"), F.coalesce(size.cast("long"), F.lit(0)).alias("size"),
        F.xxhash64(*(shuffled_by or keep.values()), F.lit(17)).alias("_hash"), F.monotonically_increasing_id().alias("row"),
    ))
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    length = F.greatest(F.lit(1), F.least(F.lit(block_tokens), F.expr(f"source_size div {least_blocks}"))).cast("long")
    before = Window.orderBy("source_no").rowsBetween(Window.unboundedPreceding, -1)
    sources = materialize(
        source_targets(sizes, weights, most_repeats).withColumn("_length", length)
        .withColumn("_blocks", F.expr("(source_size + _length - 1) div _length"))
        .withColumn("_slots", F.round(F.col("target") / F.col("_length")).cast("long"))
        .withColumn("_first_point", F.coalesce(F.sum("_slots").over(before), F.lit(0)))
    )
    total = sources.agg(F.sum("_slots")).first()[0] or 1
    inverse = pow(golden_step(total), -1, total) if total > 1 else 0

    # Offsets in each source's stream: totals of its pieces first, then a running sum in each piece.
    placed = (
        rows.withColumnRenamed("source", "_source")
        .join(sources, F.col("_source").eqNullSafe(F.col("source")))
        .withColumn("_chunk", F.shiftrightunsigned("_hash", 64 - CHUNKS_BITS))
    )
    pieces = Window.partitionBy("source_no").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunks = placed.groupBy("source_no", "_chunk").agg(F.sum("size").alias("_n")).select(
        "source_no", "_chunk", F.coalesce(F.sum("_n").over(pieces), F.lit(0)).alias("_before"))
    inside = Window.partitionBy("source_no", "_chunk").orderBy("_hash", "row").rowsBetween(Window.unboundedPreceding, -1)
    streamed = (
        placed.withColumn("_inside", F.coalesce(F.sum("size").over(inside), F.lit(0)))
        .join(chunks, ["source_no", "_chunk"])
        .withColumn("_start", F.col("_before") + F.col("_inside"))
        .filter("size > 0")
    )
    parts = (
        streamed.withColumn("_block", F.explode(F.expr("sequence(_start div _length, (_start + size - 1) div _length)")))
        .withColumn("_from", F.greatest("_start", F.expr("_block * _length")))
        .withColumn("_to", F.least(F.expr("_start + size"), F.expr("(_block + 1) * _length")))
        .select("source_no", "_block", "row", (F.col("_from") - F.col("_start")).alias("first"), (F.col("_to") - F.col("_from")).alias("taken"))
    )
    ranks = (
        sources.filter("_slots > 0")
        .select("source_no", "_blocks", "_slots", "_first_point", F.explode(F.expr(f"sequence(0L, _slots - 1, {SLOTS_PER_TASK_ROW}L)")).alias("_low"))
        .repartition("source_no", "_low")
        .withColumn("_rank", F.explode(F.expr(f"sequence(_low, least(_low + {SLOTS_PER_TASK_ROW - 1}, _slots - 1))")))
    )
    point = (F.col("_first_point") + F.col("_rank")).cast("decimal(19,0)")
    schedule = ranks.select(
        "source_no", (F.col("_rank") % F.col("_blocks")).alias("_block"), F.expr("_rank div _blocks").alias("pass"),
        ((point * F.lit(inverse).cast("decimal(19,0)")) % F.lit(total).cast("decimal(19,0)")).cast("long").alias("slot"),
    )
    taken = schedule.join(parts, ["source_no", "_block"]).select("slot", "row", "pass", "first", "taken")
    return placed.select("row", *[F.col(k).alias(n) for k, n in kept.items()], "size", "source_size", "target"), taken
