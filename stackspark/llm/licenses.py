"""Find licence notices by conditional compression.

A passage that repeats a notice compresses far better when the compressor has seen the notice.  Passages are
found by wording they share with the notices, across lines, and then aligned with the notice word by
word.  A word is a run of letters and digits, so white space, comment marks and punctuation do not matter.
"""

from __future__ import annotations

from bisect import bisect_left
from difflib import SequenceMatcher
from importlib import resources

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame

from stackspark.llm.arrow import map_texts
from stackspark.llm.hashing import Spans, mixed
from stackspark.llm.shingles import LOWER

CREATIVE_COMMONS = {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives", "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU {0}General Public License
as published by the Free Software Foundation, either version {1} of the License, or (at your option) any later version.
This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of
MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {0}General Public License for more details."""


def gnu(kind: str, short: str, version: str) -> list[str]:
    number = version.removesuffix(".0")
    return [
        f"This work is licensed under the GNU {kind}General Public License, version {number}.", f"GNU {kind}General Public License v{version}",
        f"GNU {kind}General Public License v{number}", f"Licensed under the {short} v{number}", f"{short}v{number}", f"{short}-{version}", GNU_HEADER.format(kind, number),
    ]


# Usual wordings of short notices, titles and the headers of source files; full texts are in the folder license_texts.
WORDINGS = {
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.", "Apache License 2.0", "Apache-2.0",
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.
        You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing,
        software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.
        See the License for the specific language governing permissions and limitations under the License."""],
    "MIT": ["Released under the MIT License.", "MIT License", "SPDX-License-Identifier: MIT"],
    "ISC": ["Released under the ISC License.", "ISC License", "SPDX-License-Identifier: ISC"],
    "BSD-2-Clause": ["Released under the BSD 2-Clause License.", "BSD 2-Clause"],
    "BSD-3-Clause": ["Released under the BSD 3-Clause License.", "BSD 3-Clause"],
    "GPL-2.0": gnu("", "GPL", "2.0"),
    "GPL-3.0": gnu("", "GPL", "3.0"),
    "LGPL-2.1": gnu("Lesser ", "LGPL", "2.1"),
    "LGPL-3.0": gnu("Lesser ", "LGPL", "3.0"),
    "AGPL-3.0": gnu("Affero ", "AGPL", "3.0"),
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.", "Mozilla Public License Version 2.0", "MPL-2.0",
        """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file,
        You can obtain one at http://mozilla.org/MPL/2.0/."""],
    **{f"CC-{short}-4.0": [
        f"Licensed under CC {short} 4.0.", f"CC {short} 4.0", f"Creative Commons {name} 4.0",
        f"This work is licensed under a Creative Commons {name} 4.0 International License."] for short, name in CREATIVE_COMMONS.items()},
    "CC0-1.0": ["CC0 1.0 Universal", "CC0-1.0"],
}


def full_text(name: str) -> list[str]:
    path = resources.files("stackspark.llm") / "license_texts" / f"{name}.txt"
    return [path.read_text(encoding="utf-8")] if path.is_file() else []


NOTICES = {name: [*wordings, *full_text(name)] for name, wordings in WORDINGS.items()}
# Words that do not tell licences apart.  A short notice is only found with all its other words.
PLAIN = set("a the this of to is in under terms subject work source code form licensed released license licence public general version v international spdx identifier".split())
LONG, PART = 20, 12  # of notices with LONG words or more, PART words are enough
DENSE, NEAR = 4, 32  # triples of words shared with long notices, within so many words, that make a passage worth comparing
MARGIN = 16  # words around shared wording that are compared too
COST = 3  # matching words that make up for one that differs
LEAST_SAVED = 0.3  # share of the passage's compressed size
MOST_DIFFERENT = 0.25  # share of a short notice's words

LETTER = np.isin(np.arange(256), [*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)])


WINDOW = 64  # words compared at once, and twice as many each time a notice goes on beyond them


def compressor(seen: bytes | None = None) -> zstandard.ZstdCompressor:
    known = zstandard.ZstdCompressionDict(seen, dict_type=zstandard.DICT_TYPE_RAWCONTENT) if seen else None
    if known:
        known.precompute_compress(level=19)
    return zstandard.ZstdCompressor(level=19, dict_data=known, write_content_size=False, write_dict_id=False)


ALONE = compressor()
EMPTY = len(ALONE.compress(b""))  # what any text takes


class Words:
    """The words of some bytes: where they start and end, their hashes in lower case, and hashes of each two and three in a row."""

    def __init__(self, raw: bytes):
        self.raw = raw
        codes = np.frombuffer(raw, np.uint8)
        letter = LETTER[codes]
        quotes = np.flatnonzero(codes[:-2] == 0xE2)
        quotes = quotes[codes[quotes + 1] == 0x80]  # curly quotes and dashes
        for i in range(3):
            letter[quotes + i] = False
        edges = np.flatnonzero(np.diff(np.concatenate([[False], letter, [False]])))
        self.low, self.high = edges[0::2], edges[1::2]
        self.hashes = Spans(LOWER[codes]).of(self.low, self.high)
        self.pairs = mixed(self.hashes[1:] + mixed(self.hashes[:-1]))
        self.triples = mixed(self.hashes[2:] + mixed(self.pairs[:-1]))

    def exact(self, i: int) -> bytes:
        return self.raw[self.low[i]:self.high[i]]

    def plain(self, a: int, b: int) -> bytes:
        return b" ".join(self.exact(i) for i in range(a, b)).lower()


def aligned(one: np.ndarray, other: np.ndarray) -> list[tuple[int, int]]:
    """Places of equal words in the same order: first where three words in a row occur once in both, then between those places."""
    chain: list[tuple[int, int]] = []
    if len(other) >= LONG:
        ids = [mixed(x[2:] + mixed(x[1:-1] + mixed(x[:-2]))) for x in (one, other)]
        single = [np.unique(x, return_index=True, return_counts=True) for x in ids]
        (a, at_a), (b, at_b) = ((values[times == 1], at[times == 1]) for values, at, times in single)
        _, i, j = np.intersect1d(a, b, assume_unique=True, return_indices=True)
        chain = rising(sorted(zip(at_a[i].tolist(), at_b[j].tolist())))
    found: list[tuple[int, int]] = []
    one_list, other_list = one.tolist(), other.tolist()
    edge = 64 if chain else max(len(one), len(other))
    before = (max(-1, chain[0][0] - edge), max(-1, chain[0][1] - edge)) if chain else (-1, -1)
    after = (min(len(one), chain[-1][0] + edge), min(len(other), chain[-1][1] + edge)) if chain else (len(one), len(other))
    for i, j in [*chain, after]:
        a, b = one_list[before[0] + 1:i], other_list[before[1] + 1:j]
        if a and b:
            for block in SequenceMatcher(None, a, b, autojunk=False).get_matching_blocks():
                found += [(before[0] + 1 + block.a + k, before[1] + 1 + block.b + k) for k in range(block.size)]
        if (i, j) != after:
            found.append((i, j))
        before = (i, j)
    return found


def rising(places: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest run of places (sorted by the first) whose second also rises."""
    tails: list[int] = []
    ends: list[int] = []
    previous = []
    for n, (_, j) in enumerate(places):
        at = bisect_left(tails, j)
        tails[at:at + 1], ends[at:at + 1] = [j], [n]
        previous.append(ends[at - 1] if at else -1)
    out = []
    n = ends[-1] if ends else -1
    while n >= 0:
        out.append(places[n])
        n = previous[n]
    return out[::-1]


def closest(places: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The stretch of aligned words with the highest score: one for each word, less COST for each that differs in between."""
    best, run, start, kept = 0, 0, 0, (0, 0)
    for n, (i, j) in enumerate(places):
        if n:
            run -= COST * (max(i - places[n - 1][0], j - places[n - 1][1]) - 1)
        if run <= 0:
            run, start = 0, n
        run += 1
        if run > best:
            best, kept = run, (start, n + 1)
    return places[slice(*kept)]


class Notice:
    def __init__(self, name: str, text: str):
        self.name = name
        self.words = Words(text.encode())
        self.size = len(self.words.low)
        self.seen = self.words.plain(0, self.size)
        self.compressor = compressor(self.seen)
        telling = np.array([self.words.exact(i).lower().decode() not in PLAIN for i in range(self.size)], bool)
        self.telling = set(np.flatnonzero(telling).tolist()) if self.size < LONG else set()
        named = telling & np.array([not self.words.exact(i).isdigit() for i in range(self.size)], bool)
        self.shared = np.unique(self.words.triples if self.size >= LONG else self.words.pairs[named[1:] | named[:-1]])

    def compare(self, words: Words, a: int, b: int) -> tuple[int, int, int] | None:
        """(first word, end, words that differ) of the passage of words a to b that is closest to the notice, or None."""
        places = closest(aligned(words.hashes[a:b], self.words.hashes))
        if not places:
            return None
        missing = sum(max(i - h, j - g) - 1 for (h, g), (i, j) in zip(places, places[1:]))
        whole = self.size < LONG or len(places) < PART
        if whole:
            missing += places[0][1] + self.size - 1 - places[-1][1]
            if missing > MOST_DIFFERENT * self.size or not self.telling <= {j for _, j in places}:
                return None
        other_case = sum(words.exact(a + i) != self.words.exact(j) for i, j in places)
        return a + places[0][0], a + places[-1][0] + 1, missing + other_case


class Scanner:
    def __init__(self, notices: dict[str, list[str]]):
        self.notices = [Notice(name, text) for name, texts in notices.items() for text in texts]
        self.short, self.long = (
            np.unique(np.concatenate([np.zeros(0, np.uint64), *[n.shared for n in self.notices if (n.size >= LONG) == long]])) for long in (False, True))
        self.filters = [np.zeros(1 << 20, bool) for _ in range(2)]
        for table, values in zip(self.filters, (self.short, self.long)):
            table[values >> np.uint64(44)] = True

    def hits(self, values: np.ndarray, kind: int) -> np.ndarray:
        """Where ``values`` are shared with a short (0) or long (1) notice."""
        at = np.flatnonzero(self.filters[kind][values >> np.uint64(44)])
        return at[np.isin(values[at], (self.short, self.long)[kind])]

    def passages(self, words: Words, bounds: np.ndarray):
        """(text, first word, end) of each passage with wording of a notice; ``bounds`` are the first words of the texts."""
        long = self.hits(words.triples, 1)
        dense = np.flatnonzero(long[DENSE - 1:] - long[: max(0, len(long) - DENSE + 1)] < NEAR)
        at = np.unique(np.concatenate([self.hits(words.pairs, 0), *[long[dense + i] for i in range(DENSE)]]))
        text = np.searchsorted(bounds, at, side="right") - 1
        new = np.flatnonzero(np.concatenate([[True], (np.diff(at) > 2 * MARGIN) | (np.diff(text) > 0)])) if len(at) else at
        for a, b in zip(new, np.append(new[1:], len(at))):
            yield int(text[a]), max(int(at[a]) - MARGIN, int(bounds[text[a]])), min(int(at[b - 1]) + 3 + MARGIN, int(bounds[text[a] + 1]))

    def best(self, words: Words, a: int, b: int) -> tuple[str, int, int, float, int] | None:
        """The notice that words a to b contain: (notice, first word, end, share saved, words that differ).

        The words are compressed with each notice as dictionary.  The one that saves most is taken, if its wording confirms it, else the next.
        """
        block = words.plain(a, b)
        ranked = []
        for notice in self.notices:
            mine = words.triples[a:max(a, b - 2)] if notice.size >= LONG else words.pairs[a:max(a, b - 1)]
            if np.isin(mine, notice.shared).sum() >= (DENSE if notice.size >= LONG else 1):
                ranked.append((len(notice.compressor.compress(block)), notice.size, notice.name, notice))
        for *_, notice in sorted(ranked, key=lambda x: x[:3]):
            if hit := notice.compare(words, a, b):
                low, high, different = hit
                passage = words.plain(low, high)
                saved = 1 - (len(notice.compressor.compress(passage)) - EMPTY) / (len(ALONE.compress(passage)) - EMPTY)
                if saved >= LEAST_SAVED or passage == notice.seen:  # titles can be too short to compress
                    return notice.name, low, high, saved, different
        return None

    def match(self, words: Words, a: int, b: int) -> list[tuple[str, int, int, float, int]]:
        """All notices among words a to b, in order, as ``best`` gives them.  The time grows with the number of words."""
        found, todo = [], [(a, b)]
        while todo:
            a, b = todo.pop()
            size = WINDOW
            while a < b:
                end = min(b, a + size)
                hit = self.best(words, a, end)
                if hit and hit[2] + MARGIN > end and end < b:
                    size *= 2
                elif hit:
                    found.append(hit)
                    todo += [(hit[2], b), (a, hit[1])]
                    break
                else:
                    a, size = b if end == b else end - LONG - MARGIN, WINDOW
        return sorted(found, key=lambda x: x[1])

    def scan(self, texts: list[str]):
        """(text number, notice, start, end, share saved, words that differ) of all notices; places are in characters."""
        raws = [t.encode() for t in texts]
        words = Words(b"\n".join(raws) + b"\n")
        starts = np.cumsum([0, *[len(r) + 1 for r in raws]])
        for i, a, b in self.passages(words, np.searchsorted(words.low, starts)):
            for name, low, high, saved, different in self.match(words, a, b):
                start = len(words.raw[starts[i]:words.low[low]].decode())
                end = start + len(words.raw[words.low[low]:words.high[high - 1]].decode())
                yield i, name, start, end + (texts[i][end:end + 1] == "."), saved, different


def scan(docs: DataFrame, text: Column, keep: dict[str, Column], notices: dict[str, list[str]]) -> DataFrame:
    """One row for each notice found: the ``keep`` columns, ``license``, ``start`` and ``end`` (characters), ``saved`` and ``n_different`` (words).

    ``notices`` has the usual wordings of each licence.  Of long ones a part of PART words is enough.  All
    whole texts are searched.  Null and empty texts have no notices, repeated rows give repeated results, and an empty table none.
    """

    def start():
        scanner = Scanner(notices)

        def work(texts: pa.Array):
            found = list(scanner.scan(texts.to_pylist()))
            kinds = (pa.string(), pa.int32(), pa.int32(), pa.float64(), pa.int32())
            return np.array([f[0] for f in found], np.int64), [pa.array([f[i] for f in found], k) for i, k in enumerate(kinds, 1)]

        return work

    return map_texts(docs, keep, text, "license string, start int, end int, saved double, n_different int", start)
