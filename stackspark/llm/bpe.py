"""Byte-level BPE encoding and decoding by a traversal of the trie of distinct words.

The encoding of a string by BPE ends in exactly one token.  Given the last tokens of all shorter
prefixes, the last token of a prefix is the one token that is a suffix of it and may follow the last token of what comes
before.  One walk over the trie of all distinct words therefore encodes every prefix once.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import types as T

from stackspark.llm.arrow import map_texts

WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# The same words where no character is above U+00FF, with its letters, numbers and blanks written out; twice as fast.
LETTER, NUMBER, BLANK = "A-Za-zªµºÀ-ÖØ-öø-ÿ", "0-9²³¹¼-¾", "\\t-\\r \\x85\\xa0"
LATIN_WORD = re.compile(
    f"'(?:[stmd]|re|ve|ll)| ?[{LETTER}]+| ?[{NUMBER}]+| ?[^{BLANK}{LETTER}{NUMBER}]+|[{BLANK}]+(?![^{BLANK}])|[{BLANK}]+")
KNOWN_WORDS = 300_000  # encodings a task keeps; beyond that it starts afresh
NEVER = 1 << 60


def byte_of_char() -> dict[str, int]:
    """The alphabet of byte-level vocabularies: printable bytes stand for themselves, the others for U+0100 onwards."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class Vocabulary:
    """Tokens and merges of one byte-level BPE tokenizer file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        alphabet = byte_of_char()
        spell = lambda token: bytes(alphabet[c] for c in token)
        names = spec["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.bytes_of = [b""] * (1 + max([*names.values(), *self.special.values()]))
        for token, i in names.items():
            if token not in self.special:
                self.bytes_of[i] = spell(token)
        for token, i in self.special.items():
            self.bytes_of[i] = token.encode()
        self.joined: dict[tuple[int, int], int] = {}  # pair of tokens: when it merges
        self.parts: dict[int, tuple[int, int, int]] = {}  # token: its two halves and when they merge
        for when, pair in enumerate(spec["model"]["merges"]):
            left, right = pair if isinstance(pair, list) else pair.split(" ")
            a, b, whole = names[left], names[right], names[left + right]
            self.joined[a, b] = when
            self.parts.setdefault(whole, (a, b, when))
        self.link({self.bytes_of[i]: i for t, i in names.items() if t not in self.special and self.stands(i)})

    def link(self, tokens: dict[bytes, int]) -> None:
        """Join the tokens into an automaton whose state after any text tells the longest token that ends there."""
        self.child: dict[int, int] = {}  # node << 8 | byte: next node
        self.back, self.longest = [0], [-1]  # of each node: the node of its longest known suffix; the longest token at its end
        self.shorter = [-1] * len(self.bytes_of)  # of each token: the next shorter token at its end
        for token in sorted(tokens, key=lambda t: (len(t), t)):  # every suffix's node exists before it is asked for
            node = 0
            for byte in token:
                key = node << 8 | byte
                if key not in self.child:
                    self.child[key] = len(self.back)
                    self.back.append(-1)
                    self.longest.append(-1)
                node = self.child[key]
            self.longest[node] = tokens[token]
        level = [self.child[b] for b in range(256) if b in self.child]
        for node in level:
            self.back[node] = 0
        below: dict[int, list[tuple[int, int]]] = {}
        for key, node in self.child.items():
            below.setdefault(key >> 8, []).append((key & 255, node))
        while level:
            for node in level:
                for byte, child in below.get(node, ()):
                    self.back[child] = self.step(self.back[node], byte)
            level = [child for node in level for _, child in below.get(node, ())]
            for node in level:
                shorter = self.longest[self.back[node]]
                if self.longest[node] == -1:
                    self.longest[node] = shorter
                else:
                    self.shorter[self.longest[node]] = shorter

    def step(self, node: int, byte: int) -> int:
        while node and (node << 8 | byte) not in self.child:
            node = self.back[node]
        return self.child.get(node << 8 | byte, 0)

    def edge(self, token: int, side: int) -> list[tuple[int, int]]:
        """The tokens that lie at one end of ``token`` while it is built, each with the time at which it is merged into the next."""
        found, until = [(token, NEVER)], 0
        while token in self.parts:
            token, until = self.parts[token][side], self.parts[token][2]
            found.append((token, until))
        return found[::-1]

    def meets(self, left: int, right: int) -> bool:
        """Whether a merge across the border comes before both tokens are complete."""
        a, b = self.edge(left, 1), self.edge(right, 0)
        i = j = 0
        while i < len(a) - 1 or j < len(b) - 1:
            (x, x_until), (y, y_until) = a[i], b[j]
            across = self.joined.get((x, y), NEVER)
            if across < x_until and across <= y_until and across != NEVER:  # equal merges run from the left
                return True
            if x_until <= y_until:
                i += 1
            else:
                j += 1
        return False

    def stands(self, token: int) -> bool:
        """Whether a token's own bytes are encoded as that token."""
        return token not in self.parts or not self.meets(*self.parts[token][:2])

    def follows(self, left: int, right: int) -> bool:
        """Whether ``right`` may come after ``left`` in an encoding."""
        return (left, right) not in self.joined and not self.meets(left, right)


def split_words(text: str) -> list[str]:
    try:
        text.encode("latin-1")
    except UnicodeEncodeError:
        return WORD.findall(text)
    return LATIN_WORD.findall(text)


class Encoder:
    """Encodes texts; words met before are looked up."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.size = list(map(len, vocabulary.bytes_of))
        self.known: dict[str, bytes] = {}  # ids as 32-bit numbers
        self.special_ids = {name: array("i", [i]).tobytes() for name, i in vocabulary.special.items()}
        self.allowed: dict[int, bool] = {}  # left token << 32 | right token
        self.moves: dict[int, int] = {}  # state << 8 | byte: next state
        self.special = regex.compile("(" + "|".join(map(regex.escape, sorted(vocabulary.special, key=len, reverse=True))) + ")") if vocabulary.special else None

    def learn(self, words: Iterable[str]) -> None:
        """Encode new words.  In sorted order they list the trie depth first: each word starts from the states of the prefix shared with the one before."""
        voc, allowed, moves = self.vocabulary, self.allowed, self.moves
        longest, shorter, size = voc.longest, voc.shorter, self.size
        for memory, most in ((self.known, KNOWN_WORDS), (allowed, 4 * KNOWN_WORDS), (moves, 4 * KNOWN_WORDS)):
            if len(memory) > most:
                memory.clear()
        last, nodes = [-1], [0]  # of each prefix on the path: its last token, its state
        before = b""
        for spelled, word in sorted((w.encode(), w) for w in words):
            shared, most = 0, min(len(before), len(spelled))
            while shared < most and before[shared] == spelled[shared]:
                shared += 1
            del last[shared + 1:], nodes[shared + 1:]
            node = nodes[-1]
            for end, byte in enumerate(spelled[shared:], shared + 1):
                move = node << 8 | byte
                if move not in moves:
                    moves[move] = voc.step(node, byte)
                node = moves[move]
                token = longest[node]
                while start := end - size[token]:
                    pair = last[start] << 32 | token
                    if pair not in allowed:
                        allowed[pair] = voc.follows(last[start], token)
                    if allowed[pair]:
                        break
                    token = shorter[token]
                last.append(token)
                nodes.append(node)
            before, at, tokens = spelled, len(spelled), []
            while at:
                tokens.append(last[at])
                at -= size[last[at]]
            tokens.reverse()
            self.known[word] = array("i", tokens).tobytes()

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as 32-bit numbers."""
        split = []
        for text in texts:
            parts = self.special.split(text) if self.special and any(s in text for s in self.vocabulary.special) else [text]
            split.append([[p] if i % 2 else split_words(p) for i, p in enumerate(parts)])
        held = self.known
        words = set().union(*(words for parts in split for words in parts[::2]))
        self.learn(words if len(held) > KNOWN_WORDS else words.difference(held))
        return [
            b"".join([b"".join(map((self.special_ids if i % 2 else held).__getitem__, words)) for i, words in enumerate(parts)])
            for parts in split
        ]


def encode(docs: DataFrame, text: Column, keep: dict[str, Column], vocabulary: Vocabulary) -> DataFrame:
    """The ``keep`` columns and ``ids`` (array of int) for each whole text.

    Null and empty texts have no ids.  Special tokens spelled out in a text get their own id.  The vocabulary
    is broadcast; its size does not depend on the corpus.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def start():
        encoder = Encoder(shared.value)

        def work(texts: pa.Array):
            ids = encoder.encode(texts.to_pylist())
            offsets = np.cumsum([0, *map(len, ids)]) // 4
            return None, [pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(np.frombuffer(b"".join(ids), np.int32)))]

        return work

    return map_texts(docs, keep, text, "ids array<int>", start)


def spell(ids: pa.ListArray, spelled: pa.Array) -> pa.Array:
    """The texts of lists of ids; ``spelled`` holds each id's bytes."""
    joined = spelled.take(ids.values)
    ends = np.concatenate([[0], np.cumsum(pc.binary_length(joined).to_numpy())]).astype(np.int64)
    raw = pa.Array.from_buffers(
        pa.large_binary(), len(ids), [None, pa.py_buffer(ends[ids.offsets.to_numpy()]), joined.buffers()[2] or pa.py_buffer(b"")])
    try:
        texts = raw.cast(pa.string())
    except pa.ArrowInvalid:  # not all UTF-8
        texts = pa.array([t.decode("utf-8", "replace") for t in raw.to_pylist()], pa.string())
    return pc.if_else(ids.is_valid(), texts, pa.scalar(None, pa.string()))


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``decoded``, the text of each row's ``ids``; bytes that are not UTF-8 become U+FFFD, and null ids give null."""
    shared = encoded.sparkSession.sparkContext.broadcast(vocabulary.bytes_of)
    schema = T.StructType([*encoded.schema.fields, T.StructField("decoded", T.StringType())])

    def run(batches):
        spelled = pa.array(shared.value, pa.large_binary())
        for batch in batches:
            texts = spell(batch.column(batch.schema.names.index("ids")), spelled)
            yield pa.RecordBatch.from_arrays([*batch.columns, texts], names=schema.names)

    return encoded.mapInArrow(run, schema)
