"""Cut stacks into blocks of a 3-D volume."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stackspark.functions import kernels


def volume_blocks(images: DataFrame, side: int) -> DataFrame:
    """(stack_id, bx, by, bz, sx, sy, slices, voxels) from one image for each (stack_id, slice_index).

    A block holds ``side`` slices and at most ``side`` columns and rows, x running fastest, then y, then z.  Absent slices and null pixels are NaN.
    ``slices`` counts those present.  Each task cuts its own images; a group gathers one block.
    """
    if side < 1:
        raise ValueError("the side of a block must be at least 1")

    def cut(batches):
        for batch in batches:
            stacks, slices, widths, heights = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(4))
            starts, _, values = kernels.list_values(batch.column(4))
            values = np.where(np.asarray(batch.column(4).values.is_null()), np.float32(np.nan), np.asarray(values, np.float32))
            for stack, z, width, height, start in zip(stacks, slices, widths, heights, starts):
                image = values[start:start + width * height].reshape(height, width)
                corners = [(x, y) for y in range(0, height, side) for x in range(0, width, side)]
                if not corners:
                    continue
                parts = [image[y:y + side, x:x + side] for x, y in corners]
                ints = lambda items: pa.array(np.asarray(items, np.int32))
                yield pa.RecordBatch.from_arrays([
                    pa.array([stack] * len(parts), pa.int64()), ints([x // side for x, _ in corners]), ints([y // side for _, y in corners]), ints([z // side] * len(parts)),
                    ints([z % side] * len(parts)), ints([p.shape[1] for p in parts]), ints([p.shape[0] for p in parts]), kernels.float_list_array([p.ravel() for p in parts])],
                    names=["stack_id", "bx", "by", "bz", "z", "sx", "sy", "part"])

    parts = images.select("stack_id", "slice_index", "width", "height", "pixels").mapInArrow(
        cut, "stack_id long, bx int, by int, bz int, z int, sx int, sy int, part array<float>")
    blocks = parts.groupBy("stack_id", "bx", "by", "bz", "sx", "sy").agg(F.map_from_entries(F.collect_list(F.struct("z", "part"))).alias("parts"))
    absent = F.array_repeat(F.lit(float("nan")).cast("float"), F.col("sx") * F.col("sy"))
    voxels = F.flatten(F.transform(F.sequence(F.lit(0), F.lit(side - 1)), lambda z: F.coalesce(F.element_at("parts", z), absent)))
    return blocks.select("stack_id", "bx", "by", "bz", "sx", "sy", F.size("parts").alias("slices"), voxels.alias("voxels"))
