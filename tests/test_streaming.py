"""Streaming jobs on small drops built here: results survive a stop and restart and match the batch rules."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

IMAGE_SCHEMA = (
    "image_id long, stack_id long, slice_index int, path string, width int, height int, "
    "pixels array<float>, acquired_at timestamp, ingested_at timestamp"
)
T0 = dt.datetime(2026, 3, 1, 10, 0, 0)


def _row(image_id, stack, sl, pixels, acq_h, ing_h, w=2, h=1):
    acq = None if acq_h is None else T0 + dt.timedelta(hours=acq_h)
    return (image_id, stack, sl, f"s{stack}/{sl}.tif", w, h, pixels, acq, T0 + dt.timedelta(hours=ing_h))


DROPS = [
    [
        _row(1, 1, 0, [1.0, 2.0], 0, 0.1),
        _row(2, 1, 1, [3.0, 4.0], 0, 0.2),
        _row(3, 1, 2, [1.0], 0, 0.3),  # truncated pixel array
        _row(4, 1, 3, None, 0, 0.4),  # failed read
    ],
    [
        _row(1, 1, 0, [1.0, 2.0], 0, 0.1),  # re-delivery of an earlier drop, same row
        _row(5, 1, 1, [5.0, 6.0], 1, 1.5),
        _row(6, 2, 0, [7.0, 8.0], None, 1.6),
        _row(7, 9, 0, [7.0, 8.0], 0, 1.7),  # unknown stack
    ],
    [
        _row(8, 2, 1, [9.0, 300.0], 0, 50.0),  # late by two days and out of range
        _row(9, 2, 2, [9.0, 10.0], 0, 50.5),  # late by two days
        _row(9, 2, 2, [9.0, 10.0], 0, 50.5),
    ],
]


def _landing(spark, folder, upto):
    for d in range(upto):
        path = f"{folder}/drop-{d:03d}"
        if not os.path.exists(path):
            spark.createDataFrame(DROPS[d], IMAGE_SCHEMA).coalesce(1).write.parquet(path)


def _stream(spark, folder):
    return spark.readStream.schema(IMAGE_SCHEMA).option("maxFilesPerTrigger", 1).parquet(f"{folder}/*")


def _stacks(spark):
    return spark.createDataFrame([(1, 2, 1, 8), (2, 2, 1, 8)], "stack_id long, width int, height int, bit_depth int")


LINE_SCHEMA = "line_id long, stack_id long, slice_index int, line string, loaded_at timestamp"


def test_only_pairs_with_a_new_image_are_scored(spark):
    """Made-up images, of which two are new."""
    from stackspark.operators import ncc as N

    rows = [(1, z, [float(z), 1.0, 5.0, 2.0 + z % 3], z in (2, 9)) for z in range(12)]
    images = spark.createDataFrame(rows, "stack_id long, slice_index int, pixels array<float>, arrived boolean")
    every = {(r["i"], r["j"]): r["ncc"] for r in N.pairwise_ncc(images, 4, block=3).collect()}
    some = {(r["i"], r["j"]): r["ncc"] for r in N.pairwise_ncc(images, 4, block=3, new="arrived").collect()}
    assert some == {pair: ncc for pair, ncc in every.items() if {2, 9} & set(pair)} and len(some) == 5 + 5
