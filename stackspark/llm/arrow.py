"""Run vectorised Python over the texts of a table, in pieces of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

PIECE_BYTES = 1 << 20


def pieces(batch: pa.RecordBatch, column: int, limit: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of ``batch`` whose texts take about ``limit`` bytes; a longer text is a slice of its own."""
    sizes = np.asarray(pc.binary_length(batch.column(column)).fill_null(0)).astype(np.int64)
    ends = np.cumsum(sizes)
    at = 0
    while at < len(sizes):
        to = max(at + 1, int(np.searchsorted(ends, ends[at] - sizes[at] + limit, side="right")))
        yield batch.slice(at, to - at)
        at = to


def map_texts(docs: DataFrame, keep: dict[str, Column], text: Column, schema: str, start: Callable[[], Callable]) -> DataFrame:
    """One or more rows for each text, computed in Arrow tasks next to the scan.

    ``start`` runs once in each task and returns the function that turns an Arrow array of texts (null: empty)
    into columns of ``schema``.  It may return, before them, an index array that says
    which text each row belongs to; ``keep`` columns are then repeated accordingly.
    """
    names = list(keep)
    frame = docs.select(*[c.alias(f"_k{i}") for i, c in enumerate(keep.values())], F.coalesce(text.cast("string"), F.lit("")).alias("_text"))
    made = T._parse_datatype_string(schema) if isinstance(schema, str) else schema
    out = T.StructType([T.StructField(f"_k{i}", f.dataType) for i, f in enumerate(frame.schema.fields[:-1])] + list(made.fields))
    width, labels = len(names), out.names
    arrow = [f.name for f in made.fields]

    def run(batches):
        work = start()
        for batch in batches:
            for piece in pieces(batch, width):
                rows, columns = work(piece.column(width))
                held = piece.columns[:width] if rows is None else [c.take(pa.array(rows)) for c in piece.columns[:width]]
                assert len(columns) == len(arrow)
                yield pa.RecordBatch.from_arrays([*held, *columns], names=labels)

    return frame.mapInArrow(run, out).withColumnsRenamed({f"_k{i}": n for i, n in enumerate(names)})
