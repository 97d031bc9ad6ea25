"""Coordinate transforms: parse transform lines, map to section units, bounds and target grids.

A transform line is csv text whose given field is the slice's coordinate in scan
units.  Parsing is strict about number syntax (plain, fixed or exponent
notation); NaN and infinity are rejected.  Per slice the latest loaded line wins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stackspark.operators.common import fail_if_any
from stackspark.operators.validate import first_per_key

# Accepted number syntax for a coordinate field (after trimming white space).
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# Rows per chunk when a per-row integer range is generated in parallel.
RANGE_CHUNK = 1 << 16


def field_text(line: F.Column, separator: str = ",", field: int = 0) -> F.Column:
    """Field ``field`` (0-based) of ``line`` split on the literal ``separator``, trimmed; NULL if missing."""
    parts = F.split(line, "\\Q" + separator + "\\E", -1)
    return F.regexp_replace(F.get(parts, F.lit(field)), r"^\s+|\s+$", "")


def parse_number(text: F.Column) -> F.Column:
    """Double value of ``text`` when it is a finite number in plain or exponent notation, else NULL."""
    value = text.try_cast("double")
    return F.when(text.rlike(NUMBER_PATTERN) & (F.abs(value) < F.lit(float("inf"))), value)


def extract_csv(lines: DataFrame, separator: str = ",", field: int = 0, strict: bool = True) -> DataFrame:
    """(line_id, slice_index, value) per input row; strict mode fails on a missing or non-numeric field."""
    out = lines.select("line_id", "slice_index", parse_number(field_text(F.col("line"), separator, field)).alias("value"))
    if strict:
        fail_if_any(out.where(F.col("value").isNull()), "transform line without a numeric field")
    return out


def parse_transforms(lines: DataFrame, separator: str = ",", field: int = 0) -> DataFrame:
    """Distinct lines (exact repeats once) with ``coord`` (NULL when unparsable) and a quarantine reason."""
    distinct = lines.dropDuplicates(["line_id"])
    text = field_text(F.col("line"), separator, field)
    value = parse_number(text)
    reason = (
        F.when(F.col("line").isNull() | (F.regexp_replace("line", r"\s", "") == ""), F.lit("empty"))
        .when(text.isNull(), F.lit("missing_field"))
        .when(value.isNull(), F.lit("not_a_number"))
    )
    return distinct.withColumn("coord", value).withColumn("reason", reason)


def latest_lines(parsed: DataFrame) -> DataFrame:
    """Per (stack_id, slice_index) the parsed line with the latest ``loaded_at``, tie highest ``line_id``."""
    good = parsed.where(F.col("reason").isNull())
    return first_per_key(good, ["stack_id", "slice_index"], [F.col("loaded_at").desc(), F.col("line_id").desc()])


def ingest_transforms(lines: DataFrame, separator: str = ",", field: int = 0) -> tuple[DataFrame, DataFrame]:
    """(coordinates, quarantine): one coordinate per slice, and the unparsable lines with a reason."""
    parsed = parse_transforms(lines, separator, field)
    coords = latest_lines(parsed).select("stack_id", "slice_index", "coord", "line_id")
    bad = parsed.where(F.col("reason").isNotNull()).select("line_id", "stack_id", "slice_index", "line", "reason")
    return coords, bad


def affine(coords: DataFrame, stacks: DataFrame | None = None, scans: float | None = None) -> DataFrame:
    """Section units per stack: ``(c - c0) / s``, c0 = coordinate of the lowest slice_index.

    ``s`` is ``scans`` when given, else the stack's ``scans_per_section``.
    """
    origin = coords.groupBy("stack_id").agg(F.min_by("coord", "slice_index").alias("_c0"))
    if scans is None:
        if stacks is None:
            raise ValueError("either stacks or scans must be given")
        per_stack = origin.join(stacks.select("stack_id", F.col("scans_per_section").alias("_s")), "stack_id")
    else:
        per_stack = origin.withColumn("_s", F.lit(float(scans)))
    joined = coords.join(per_stack, "stack_id")
    return joined.withColumn("coord", (F.col("coord") - F.col("_c0")) / F.col("_s").cast("double")).drop("_c0", "_s")


def bounds(coords: DataFrame) -> DataFrame:
    """(stack_id, min_coord, max_coord, n) over the given coordinates."""
    return coords.groupBy("stack_id").agg(
        F.min("coord").alias("min_coord"), F.max("coord").alias("max_coord"), F.count(F.lit(1)).alias("n")
    )


def spread_range(df: DataFrame, start: F.Column, stop: F.Column, out: str, chunk: int = RANGE_CHUNK) -> DataFrame:
    """One row per integer ``start <= v < stop`` of every input row, generated in parallel.

    The range is first cut into chunks of ``chunk`` values; chunk rows are
    redistributed before the inner expansion, so one huge range never lands on a
    single task.
    """
    with_bounds = df.withColumn("_lo", start.cast("long")).withColumn("_hi", stop.cast("long"))
    with_bounds = with_bounds.where(F.col("_hi") > F.col("_lo"))
    n_chunks = F.ceil((F.col("_hi") - F.col("_lo")) / F.lit(chunk)).cast("long")
    chunks = with_bounds.withColumn("_c", F.explode(F.sequence(F.lit(0).cast("long"), n_chunks - 1)))
    chunks = chunks.repartition(F.col("_c"), F.col(df.columns[0]))
    c_lo = F.col("_lo") + F.col("_c") * chunk
    c_hi = F.least(F.col("_hi"), c_lo + chunk) - 1
    expanded = chunks.withColumn(out, F.explode(F.sequence(c_lo, c_hi)))
    return expanded.drop("_lo", "_hi", "_c")


def target_grid(bounds_df: DataFrame) -> DataFrame:
    """(stack_id, target_id, position): targets 0..trunc(max - min) per stack, grid starting at 0."""
    count = (F.col("max_coord") - F.col("min_coord")).cast("long") + 1
    grid = spread_range(bounds_df.select("stack_id", "min_coord", "max_coord"), F.lit(0), count, "target_id")
    return grid.select("stack_id", "target_id", F.col("target_id").cast("double").alias("position"))


def order_breaks(coords: DataFrame) -> DataFrame:
    """Slices whose coordinate is not above the previous slice's (by slice_index): ties and steps back.

    The previous slice is found per stack with ``lag`` over slice order; the window
    is partitioned by stack and bucketed by slice range so one stack is not one task.
    """
    width = 4096
    keyed = coords.withColumn("_bk", F.floor(F.col("slice_index") / F.lit(width)))
    w = Window.partitionBy("stack_id", "_bk").orderBy("slice_index")
    local = keyed.withColumn("prev_slice", F.lag("slice_index").over(w)).withColumn(
        "prev_coord", F.lag("coord").over(w)
    )
    # The first slice of a bucket takes its predecessor from the last slice of the nearest lower bucket.
    last = keyed.groupBy("stack_id", "_bk").agg(F.max_by(F.struct("slice_index", "coord"), "slice_index").alias("_last"))
    prev_bucket = Window.partitionBy("stack_id").orderBy("_bk")
    carry = last.withColumn("_carry", F.lag("_last").over(prev_bucket)).select("stack_id", "_bk", "_carry")
    joined = local.join(carry, ["stack_id", "_bk"], "left")
    prev_slice = F.coalesce(F.col("prev_slice"), F.col("_carry.slice_index"))
    prev_coord = F.when(F.col("prev_slice").isNotNull(), F.col("prev_coord")).otherwise(F.col("_carry.coord"))
    out = joined.select(
        "stack_id", "slice_index", prev_slice.alias("prev_slice"), prev_coord.alias("prev_coord"), "coord"
    ).where(F.col("prev_slice").isNotNull() & (F.col("coord") <= F.col("prev_coord")))
    return out.withColumn("kind", F.when(F.col("coord") == F.col("prev_coord"), F.lit("tie")).otherwise(F.lit("backwards")))


def slice_rows(rows: DataFrame, start: int, stop: int) -> DataFrame:
    """Rows numbered ``row_no`` kept for start <= row_no < stop; fails when fewer than stop - start remain."""
    kept = rows.where((F.col("row_no") >= start) & (F.col("row_no") < stop))
    n = kept.count()
    if n < stop - start:
        raise ValueError(f"indexed source has {n} rows in [{start}, {stop}), expected {stop - start}")
    return kept
