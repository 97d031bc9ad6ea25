"""Document fingerprints from closed syncmers, matched by position.

A window of K characters is a closed syncmer if the least of its inner S-character hashes stands at its
start or its end.  That depends on the window alone, so an edit changes only the anchors it touches,
and the others keep their hashes and their distances from one another.
"""

from __future__ import annotations

import base64

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stackspark.llm.arrow import pieces
from stackspark.llm.hashing import Spans, mixed, sliding_min

K, S = 32, 8
FINE_K, FINE_S = 6, 3  # windows that short texts have as well
FINE_BELOW = 2 * (2 * K - S - 1)  # characters; a text of half as many has an anchor for certain
FINE = np.uint64(1 << 63)  # marks the anchors of fine windows, in the top bit of the position
WHOLE = np.uint64(0x9FB21C651E98DF25)


def syncmers(texts: list[str], width: int, inner: int) -> list[np.ndarray]:
    """The anchors of each text: positions, and 32-bit hashes of the windows of ``width`` characters there.

    Codes are hashed over all texts at once, and windows that cross from one text into the next are left out.
    """
    sizes = np.array([len(t) for t in texts], np.int64)
    ends = np.cumsum(sizes)
    codes = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)
    if len(codes) < width:
        return [np.zeros(0, np.uint64)] * len(texts)
    spans = Spans(codes)
    hashes = spans.windows(inner)
    least = sliding_min(hashes, width - inner + 1)
    anchors = np.flatnonzero((hashes[: len(least)] == least) | (hashes[width - inner:] == least))
    anchors = anchors[anchors + width <= ends[np.searchsorted(ends, anchors, side="right")]]
    owner = np.searchsorted(ends, anchors, side="right")
    packed = ((anchors - (ends - sizes)[owner]).astype(np.uint64) << np.uint64(32)) | (spans.of(anchors, anchors + width) >> np.uint64(32))
    cuts = np.searchsorted(owner, np.arange(len(texts) + 1))
    return [packed[a:b] for a, b in zip(cuts[:-1], cuts[1:])]


def fingerprint_all(texts: list[str]) -> list[str]:
    """One fingerprint for each text: base64 of its anchors, each a 32-bit position and the 32-bit hash of its window.

    A short text can lie between two anchors, so texts below FINE_BELOW characters also have those of finer windows.  One that
    has none of these either is one anchor, the hash of the whole.  Only an empty text has no anchors.
    """
    found = syncmers(texts, K, S)
    short = [i for i, t in enumerate(texts) if 0 < len(t) < FINE_BELOW]
    for i, fine in zip(short, syncmers([texts[i] for i in short], FINE_K, FINE_S)):
        if not len(fine):
            codes = np.frombuffer(texts[i].encode("utf-32-le", "surrogatepass"), np.uint32)
            fine = mixed(Spans(codes).raw(np.array([0]), np.array([len(codes)])) ^ WHOLE) >> np.uint64(32)
        found[i] = np.concatenate([found[i], fine | FINE])
    return [base64.b64encode(x.astype(">u8").tobytes()).decode() for x in found]


def likeness(one: str, other: str) -> float:
    """Share of anchors, of the longer fingerprint, that match at the commonest shift.

    Two short texts are compared by their fine windows, others by the wide ones.  1 for equal fingerprints, two empty ones included.
    """
    if one == other:
        return 1.0
    a, b = (np.frombuffer(base64.b64decode(x), ">u8").astype(np.uint64) for x in (one, other))
    fine = len(a) and len(b) and a[-1] >= FINE and b[-1] >= FINE
    a, b = (x[x >= FINE] ^ FINE if fine else x[x < FINE] for x in (a, b))
    if not len(a) or not len(b):
        return 0.0
    low = np.uint64(0xFFFFFFFF)
    order = np.argsort(b & low, kind="stable")
    hashes = (b & low)[order]
    at = np.searchsorted(hashes, a & low)
    found = np.flatnonzero(hashes[np.minimum(at, len(b) - 1)] == (a & low))
    if not len(found):
        return 0.0
    here = (a[found] >> np.uint64(32)).astype(np.int64)
    there = (b[order[at[found]]] >> np.uint64(32)).astype(np.int64)
    same = np.isin(b, a).sum()  # anchors repeated in a text match in place even where the first of their kind does not
    return float(min(1.0, max(np.unique(here - there, return_counts=True)[1].max(), same) / max(len(a), len(b))))


def add_fingerprints(docs: DataFrame, columns: dict[str, str], pairs: dict[str, tuple[str, str]]) -> DataFrame:
    """Add a fingerprint for each text column (``columns``: new name to text column) and the likeness of pairs of them.

    The text columns are dropped.  Null texts count as empty; repeated rows are treated alike; all
    work is done row by row next to the scan, over whole texts.  New names must not be among the others.
    """
    texts = list(columns.values())
    others = [f for f in docs.schema.fields if f.name not in texts]
    schema = T.StructType([*others, *[T.StructField(n, T.StringType()) for n in columns], *[T.StructField(n, T.DoubleType()) for n in pairs]])
    frame = docs.select(*[F.col(f"`{f.name}`") for f in others], *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in texts])

    def run(batches):
        for batch in batches:
            for piece in pieces(batch, len(others)):
                made = {n: fingerprint_all(piece.column(len(others) + i).to_pylist()) for i, n in enumerate(columns)}
                near = [pa.array([likeness(x, y) for x, y in zip(made[a], made[b])], pa.float64()) for a, b in pairs.values()]
                yield pa.RecordBatch.from_arrays([*piece.columns[: len(others)], *[pa.array(v, pa.string()) for v in made.values()], *near], names=schema.names)

    return frame.mapInArrow(run, schema)
