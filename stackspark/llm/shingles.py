"""Sets of hashed word shingles, computed for many texts at once."""

from __future__ import annotations

import numpy as np

from stackspark.llm.hashing import Spans, mixed

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
BLANK = np.isin(np.arange(256), [32, *range(9, 14)])


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash and byte length of every word, A to Z in lower case, and the bounds of each text's words."""
    joined = LOWER[np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)]
    edges = np.flatnonzero(np.diff(np.concatenate([[True], BLANK[joined]])))
    low, high = edges[0::2], edges[1::2]
    ends = np.cumsum([len(t) + 1 for t in texts])
    return Spans(joined).of(low, high), high - low, np.searchsorted(low, np.concatenate([[0], ends]))


def shingle_sets(texts: list[bytes], width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of all texts as sorted runs, and the bounds of each text's run.

    A shingle is ``width`` successive words, A to Z in lower case; a text with fewer words has one shingle, all of them; one
    without words has none.  The top six bits of a shingle's 64 fall with its length, so that the longest,
    which tend to be the rarest, sort first.  The other 58 are a hash.
    """
    words, sizes, firsts = word_hashes(texts)
    counts = np.diff(firsts)
    owner = np.repeat(np.arange(len(texts)), counts)
    place = np.arange(len(words)) - firsts[:-1][owner]
    span = np.minimum(width, counts)[owner]
    starts = np.flatnonzero(place + span <= counts[owner])
    total, length = np.zeros(len(starts), np.uint64), np.zeros(len(starts), np.int64)
    for i in range(width):
        there = np.flatnonzero(i < span[starts])
        at = starts[there] + i
        total[there] = mixed(total[there] + words[at] + np.uint64(i + 1))
        length[there] += sizes[at]
    tokens = ((63 - np.minimum(63, length)).astype(np.uint64) << np.uint64(58)) | (total >> np.uint64(6))
    return sorted_sets(tokens, owner[starts], len(texts))


def sorted_sets(tokens: np.ndarray, owner: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(tokens)
    order = order[np.argsort(owner[order].astype(np.uint16 if count < 65536 else np.int64), kind="stable")]
    tokens, owner = tokens[order], owner[order]
    if len(tokens):
        new = np.concatenate([[True], (tokens[1:] != tokens[:-1]) | (owner[1:] != owner[:-1])])
        tokens, owner = tokens[new], owner[new]
    return tokens, np.searchsorted(owner, np.arange(count + 1))
