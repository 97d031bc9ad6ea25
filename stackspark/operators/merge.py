"""Render weights and Gaussian-weighted merging of source images into target images.

The weighted sum per target pixel is an additive aggregate: ``wsum[p] = sum(w*v)``
and ``wtot[p] = sum(w)`` over contributions whose pixel is > 0 and not NaN.  Rows
are hash-partitioned by target and sorted within partitions (the shuffle a grouped
aggregation does), then one Arrow function per partition folds the contiguous rows
of each target, carrying a target's accumulator across batches: memory stays at one
accumulator plus one batch whatever the group size, with one Python call per batch.

Neighbouring targets share most of their sources.  ``target_runs`` groups the weights so that a source is sent
once to a run of targets, as compressed bytes, instead of once to each of them; ``weighted_merge`` takes both forms.
"""


from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from stackspark.functions import kernels
from stackspark.operators.common import fail_if_any
from stackspark.operators.knn import gauss_weight

TOGETHER = 64  # most targets in a run


def render_weights(neighbors: DataFrame, sigma: float = 0.5, keys: Sequence[str] = ("stack_id",)) -> DataFrame:
    """(keys..., slice_index, target_id, weight) from k-NN rows."""
    return neighbors.select(*keys, "slice_index", "target_id", gauss_weight(F.col("distance"), sigma).alias("weight"))


def weight_filter(weights: DataFrame, threshold: float) -> DataFrame:
    """Rows with weight strictly above ``threshold``; NaN never passes."""
    return weights.where(~F.isnan("weight") & (F.col("weight") > F.lit(threshold)))


def group_targets(weights: DataFrame, sources: DataFrame, keys: Sequence[str] = ("stack_id",)) -> DataFrame:
    """One row per source slice: ``targets`` = list of (target_id, weight) sorted by target_id.

    Every row of ``sources`` (keys, slice_index) appears, with an empty list when no target chose it.
    """
    keys = list(keys)
    grouped = weights.groupBy(*keys, "slice_index").agg(
        F.array_sort(F.collect_list(F.struct(F.col("target_id").cast("long").alias("target_id"), "weight"))).alias(
            "targets"
        )
    )
    empty = F.array().cast(T.ArrayType(T.StructType([
        T.StructField("target_id", T.LongType()), T.StructField("weight", T.DoubleType())])))
    return (
        sources.select(*keys, "slice_index")
        .distinct()
        .join(grouped, [*keys, "slice_index"], "left")
        .select(*keys, "slice_index", F.coalesce(F.col("targets"), empty).alias("targets"))
    )


def target_runs(weights: DataFrame, pixels: F.Column, keys: Sequence[str] = ("stack_id",)) -> DataFrame:
    """(keys..., run, together, slice_index, targets): each source with its (target_id, weight) in one run of ``together`` targets.

    ``pixels`` is the number of pixels of an image: the larger the images, the shorter the runs, so that a run fits the memory of a task.
    """
    together = F.greatest(F.lit(1), F.least(F.lit(TOGETHER), F.floor(F.lit(kernels.PIECE_PIXELS) / pixels))).cast("int")
    placed = weights.withColumn("together", F.coalesce(together, F.lit(1))).withColumn("run", F.floor(F.col("target_id") / F.col("together")))
    return placed.groupBy(*keys, "run", "together", "slice_index").agg(F.collect_list(F.struct("target_id", "weight")).alias("targets"))


def flatten_targets(grouped: DataFrame, keys: Sequence[str] = ("stack_id",)) -> DataFrame:
    """One row per list element: (keys..., slice_index, target_id, weight); empty lists give none."""
    exploded = grouped.select(*keys, "slice_index", F.explode("targets").alias("_t"))
    return exploded.select(*keys, "slice_index", F.col("_t.target_id").alias("target_id"), F.col("_t.weight").alias("weight"))


def reverse_map(weights: DataFrame, keys: Sequence[str] = ("stack_id",)) -> DataFrame:
    """Swap key and inner key: (source, target, weight) becomes (target, source, weight)."""
    return weights.select(*keys, "target_id", "slice_index", "weight")


def lookup_join(
    images: DataFrame,
    weights: DataFrame,
    keys: Sequence[str] = ("stack_id",),
    strict: bool = True,
    sources: DataFrame | None = None,
) -> DataFrame:
    """Attach each source image to its weight rows: (keys..., target_id, slice_index, weight, pixels).

    Rows of ``target_runs`` get theirs in the same way and keep their columns.  ``sources`` lists the slices that have a coordinate; in strict mode an image
    without one fails the job, in lenient mode it is dropped.
    """
    keys = list(keys)
    if strict:
        if sources is None:
            raise ValueError("strict mode needs the sources that have a coordinate")
        missing = images.select(*keys, "slice_index").join(sources.select(*keys, "slice_index"), [*keys, "slice_index"], "left_anti")
        fail_if_any(missing, "image without coordinate")
    joined = weights.join(images.select(*keys, "slice_index", "pixels"), [*keys, "slice_index"])
    if "targets" in weights.columns:
        return joined.select(*weights.columns, "pixels")
    return joined.select(*keys, "target_id", "slice_index", "weight", "pixels")


def _finish(keys: list, wsum: np.ndarray, wtot: np.ndarray, normalise: bool) -> tuple:
    if not normalise:
        return (*keys, wsum, wtot)
    with np.errstate(invalid="ignore", divide="ignore"):
        val = np.where(wtot > 0, wsum / np.where(wtot > 0, wtot, 1.0), np.nan)
    return (*keys, val.astype(np.float32), wtot <= 0)


def _out_batch(done: list[tuple], key_types: list[pa.DataType], key_names: list[str], normalise: bool) -> pa.RecordBatch:
    cols = {name: pa.array([d[i] for d in done], type=t) for i, (name, t) in enumerate(zip(key_names, key_types))}
    nk = len(key_names)
    if normalise:
        flat = np.concatenate([d[nk] for d in done]) if done else np.zeros(0, np.float32)
        mask = np.concatenate([d[nk + 1] for d in done]) if done else np.zeros(0, bool)
        offsets = np.zeros(len(done) + 1, np.int32)
        np.cumsum([len(d[nk]) for d in done], out=offsets[1:])
        cols["pixels"] = pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat, pa.float32(), mask=mask))
    else:
        for j, name in enumerate(("wsum", "wtot")):
            flat = np.concatenate([d[nk + j] for d in done]) if done else np.zeros(0)
            offsets = np.zeros(len(done) + 1, np.int32)
            np.cumsum([len(d[nk + j]) for d in done], out=offsets[1:])
            cols[name] = pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat, pa.float64()))
    return pa.RecordBatch.from_pydict(cols)


def _fold_sorted(key_names: list[str], key_types: list[pa.DataType], normalise: bool):
    """Fold key-sorted rows of a partition into one (sum, weight) accumulator per key.

    Rows of one key are contiguous; a key may continue into the next Arrow batch, so
    its accumulator is carried over.  Memory is one batch plus one accumulator.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        carry_key, carry = None, None
        for batch in kernels.in_pieces(batches):
            n = batch.num_rows
            if n == 0:
                continue
            keys = list(zip(*[batch.column(k).to_pylist() for k in key_names]))
            starts, lengths, values = kernels.list_values(batch.column("pixels"))
            w = batch.column("weight").to_numpy(zero_copy_only=False).astype(np.float64)
            bounds = [0] + [i for i in range(1, n) if keys[i] != keys[i - 1]] + [n]
            done = []
            for a, b in zip(bounds[:-1], bounds[1:]):
                length = int(lengths[a])
                if np.any(lengths[a:b] != length):
                    raise ValueError("images merged into one target differ in pixel count")
                pix = values[starts[a:b, None] + np.arange(length)[None, :]]
                with np.errstate(invalid="ignore"):
                    ok = ~np.isnan(pix) & (pix > 0)
                ww = w[a:b, None]
                acc = ((np.where(ok, pix, 0.0) * ww).sum(axis=0), (ok * ww).sum(axis=0))
                if carry is not None and keys[a] == carry_key:
                    if len(carry[0]) != length:
                        raise ValueError("images merged into one target differ in pixel count")
                    acc = (carry[0] + acc[0], carry[1] + acc[1])
                elif carry is not None:
                    done.append(_finish(list(carry_key), *carry, normalise))
                carry_key, carry = keys[a], acc
            if done:
                yield _out_batch(done, key_types, key_names, normalise)
        if carry is not None:
            yield _out_batch([_finish(list(carry_key), *carry, normalise)], key_types, key_names, normalise)

    return run


def _merge_runs(group: list[str], key_names: list[str], key_types: list[pa.DataType]):
    """Merge the targets of each run; the rows of a run follow each other and may go on in the next Arrow batch."""

    def finished(key: tuple, sums: dict[int, list[np.ndarray]]) -> pa.RecordBatch:
        named = dict(zip(group, key))
        done = [_finish([target if k == "target_id" else named[k] for k in key_names], *sums[target], True) for target in sorted(sums)]
        return _out_batch(done, key_types, key_names, True)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, sums = None, {}
        for batch in batches:
            keys = list(zip(*[batch.column(k).to_pylist() for k in [*group, "run"]]))
            together = batch.column("together").to_pylist()
            at = 0
            while at < len(keys):
                to = at + 1
                while to < len(keys) and to - at < together[at] and keys[to] == keys[at]:
                    to += 1
                if keys[at] != current:
                    if sums:
                        yield finished(current, sums)
                    current, sums = keys[at], {}
                pixels = kernels.unpacked(batch.column("pixels").slice(at, to - at))
                lists = batch.column("targets").slice(at, to - at).to_pylist()
                targets = sorted({t["target_id"] for row in lists for t in row})
                place = {target: i for i, target in enumerate(targets)}
                weights = np.zeros((len(targets), to - at))
                for source, row in enumerate(lists):
                    for t in row:
                        weights[place[t["target_id"]], source] += t["weight"]
                with np.errstate(invalid="ignore"):
                    ok = pixels > 0
                found = zip(targets, weights @ np.where(ok, pixels, 0.0), weights @ ok.astype(np.float64))
                for target, wsum, wtot in found:
                    if target not in sums:
                        sums[target] = [wsum, wtot]
                    elif len(sums[target][0]) != len(wsum):
                        raise ValueError("images merged into one target differ in pixel count")
                    else:
                        sums[target] = [sums[target][0] + wsum, sums[target][1] + wtot]
                at = to
        if sums:
            yield finished(current, sums)

    return run


def _fold(rows: DataFrame, keys: list[str], schema: T.StructType, normalise: bool) -> DataFrame:
    data = rows.select(*keys, "weight", "pixels").where(F.col("pixels").isNotNull())
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = data.repartition(parts, *keys).sortWithinPartitions(*keys)
    key_types = [to_arrow_type(rows.schema[k].dataType) for k in keys]
    return ordered.mapInArrow(_fold_sorted(keys, key_types, normalise), schema)


def _key_fields(df: DataFrame, keys: list[str]) -> list[T.StructField]:
    return [T.StructField(k, df.schema[k].dataType) for k in keys]


def weighted_sums(rows: DataFrame, keys: Sequence[str] = ("stack_id", "target_id")) -> DataFrame:
    """(keys..., wsum ARRAY<DOUBLE>, wtot ARRAY<DOUBLE>) per target from (keys, weight, pixels) rows."""
    keys = list(keys)
    schema = T.StructType(
        _key_fields(rows, keys)
        + [T.StructField("wsum", T.ArrayType(T.DoubleType())), T.StructField("wtot", T.ArrayType(T.DoubleType()))]
    )
    return _fold(rows, keys, schema, normalise=False)


def weighted_merge(rows: DataFrame, keys: Sequence[str] = ("stack_id", "target_id")) -> DataFrame:
    """(keys..., pixels ARRAY<FLOAT>): per pixel sum(w*v)/sum(w) over positive, non-NaN contributions.

    A pixel with no qualifying contribution is NULL.  ``rows`` are weight rows with their images, or ``target_runs``
    with images packed by ``pixels.pack``; of these, a partition of the result holds neighbouring targets of few stacks.
    """
    keys = list(keys)
    if "targets" in rows.columns:
        group = [k for k in keys if k != "target_id"]
        fields = [T.StructField(k, T.LongType() if k == "target_id" else rows.schema[k].dataType) for k in keys]
        parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        data = rows.select(*group, "run", "together", "targets", "pixels").where(F.col("pixels").isNotNull())
        ordered = data.repartitionByRange(parts, *group, "run").sortWithinPartitions(*group, "run")
        merge = _merge_runs(group, keys, [to_arrow_type(f.dataType) for f in fields])
        return ordered.mapInArrow(merge, T.StructType([*fields, T.StructField("pixels", T.ArrayType(T.FloatType()))]))
    schema = T.StructType(_key_fields(rows, keys) + [T.StructField("pixels", T.ArrayType(T.FloatType()))])
    return _fold(rows, keys, schema, normalise=True)
