"""Merge the slices of thick sections by the median of every pixel, in memory that does not grow with their number."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stackspark.functions import kernels
from stackspark.operators.tiles import tile

CHUNK = 4096  # pixels of which one task holds the counts


def added(codes: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct codes in order, and the sum of the times of each."""
    order = np.argsort(codes, kind="stable")
    codes, times = codes[order], times[order]
    first = np.flatnonzero(np.diff(codes, prepend=-1))
    return codes[first], np.add.reduceat(times, first) if len(first) else times


def median_sections(images: DataFrame) -> DataFrame:
    """(stack_id, section, slices, pixels) from images (stack_id, section, pixels): for each pixel the lower median of its values above 0, null without any.

    Each pixel's values are counted as they arrive, so a task holds its distinct values and not its slices.  Damage in fewer than
    half of the slices leaves no trace.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, times, size, key = np.zeros(0, np.int64), np.zeros(0, np.int64), 0, None
        for batch in batches:
            key = [batch.column(c)[0].as_py() for c in ("stack_id", "section", "chunk_id")] if len(batch) else key
            values = kernels.dense_rows(batch.column("pixels")).astype(np.float32)
            size = max(size, values.shape[1])
            slices, place = np.nonzero(values > 0)
            # The bits of floats above 0 rise with their value.
            new = place << 32 | values[slices, place].view(np.int32)
            codes, times = added(np.concatenate([codes, new]), np.concatenate([times, np.ones(len(new), np.int64)]))
        place = codes >> 32
        total = np.bincount(place, times, size).astype(np.int64)
        before = np.concatenate([[0], np.cumsum(total)])
        middle = np.searchsorted(np.cumsum(times), before[:-1] + (total + 1) // 2)
        found = np.zeros(size, np.float32)
        found[total > 0] = (codes[middle[total > 0]] & 0xFFFFFFFF).astype(np.int32).view(np.float32)
        pixels = pa.ListArray.from_arrays(pa.array([0, size], pa.int32()), pa.array(found, pa.float32(), mask=total == 0))
        yield pa.RecordBatch.from_arrays(
            [pa.array([key[0]], pa.int64()), pa.array([key[1]], pa.int64()), pa.array([key[2]], pa.int32()), pixels], names=["stack_id", "section", "chunk_id", "pixels"])

    chunks = tile(images.select("stack_id", "section", "pixels"), CHUNK, id_cols=["stack_id", "section"], keep_empty=True)
    merged = chunks.groupBy("stack_id", "section", "chunk_id").applyInArrow(run, "stack_id long, section long, chunk_id int, pixels array<float>")
    whole = merged.groupBy("stack_id", "section").agg(F.array_sort(F.collect_list(F.struct("chunk_id", "pixels"))).alias("c"))
    number = images.groupBy("stack_id", "section").agg(F.count(F.lit(1)).alias("slices"))
    return whole.join(number, ["stack_id", "section"]).select("stack_id", "section", "slices", F.flatten(F.transform("c", lambda c: c["pixels"])).alias("pixels"))
