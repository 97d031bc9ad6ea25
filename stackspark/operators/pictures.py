"""Tell equal pictures by a digest of their content, so that each needs to be stored only once."""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stackspark.functions import kernels


def picture_digests(images: DataFrame) -> DataFrame:
    """(image_id, picture): one row for each image id with pixels and a 128-bit digest of its sides and pixels.

    NaN equals NaN, null equals null and 0 equals -0.  Repeated rows of one id count once.
    """

    def run(batches):
        for batch in batches:
            sides = zip(batch.column(1).to_pylist(), batch.column(2).to_pylist())
            starts, lengths, values = kernels.list_values(batch.column(3))
            values = np.asarray(values, np.float32) + np.float32(0)
            values[np.isnan(values)] = np.nan
            missing = np.asarray(batch.column(3).values.is_null())
            out = []
            for side, start, size in zip(sides, starts, lengths):
                digest = hashlib.blake2b(f"{side} {size}".encode() + values[start:start + size].tobytes(), digest_size=16)
                if missing[start:start + size].any():
                    digest.update(np.packbits(missing[start:start + size]).tobytes())
                out.append(digest.digest())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(out, pa.binary())], names=["image_id", "picture"])

    found = images.where(F.col("pixels").isNotNull()).select("image_id", "width", "height", "pixels").mapInArrow(run, "image_id long, picture binary")
    return found.groupBy("image_id").agg(F.min("picture").alias("picture"))


def first_copies(digests: DataFrame) -> DataFrame:
    """(image_id, first_id, copies): the smallest id with the same picture, and how many ids have it.

    A picture that many ids share is counted before the shuffle, and the join back can be split, so it makes no large task.
    """
    pictures = digests.groupBy("picture").agg(F.min("image_id").alias("first_id"), F.count(F.lit(1)).alias("copies"))
    return digests.join(pictures, "picture").select("image_id", "first_id", "copies")
