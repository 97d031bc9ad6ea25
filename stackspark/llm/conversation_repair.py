"""Repair the order of roles in conversations by the cheapest edits.

A sound conversation may open with the system, then user and assistant take turns, and the assistant has the last word.
Messages can be kept, given another role, deleted or inserted.  Of the cheapest ways the one whose letters come first in the alphabet
is taken, so that repeated runs agree.

Each way is one integer: its high digits are the cost and its low digits the letters of its edits, from left to right, with zeros after
the last.  The least integer is then the cheapest way and the first in the alphabet at once.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stackspark.operators.common import materialize

LETTERS = "DIKR"  # delete, insert, keep, rerole
BITS = 3
DELETE, INSERT, REROLE, TRUNCATED = 4, 3, 3, 3
#: Where a conversation can stand, and where each role initial leads.  It may end at the start or after an assistant.
NEXT = {"start": {"s": "system", "u": "user"}, "system": {"u": "user"}, "user": {"a": "assistant"}, "assistant": {"u": "user"}}
ADDED = {"start": "user", "system": "user", "user": "assistant", "assistant": "user"}  # the role that an edit can put there
LEGAL = {"su", "ua", "au"}
FAULTS = ("blank", "duplicate", "truncated")


def cheapest(rows: list[tuple[str, str | None]]) -> tuple[int, str]:
    """Cost and letters of the best edits for rows of (role initial, fault).

    Works back from the end.  At each message it keeps the best way to the end from each of the four places, so the time for n messages grows with
    n times the length of the integers: a few seconds for 50,000 messages.
    """
    width = BITS * (3 * len(rows) + 2)  # at most two insertions before each message and after the last
    letters = (1 << width) - 1

    def via(letter: str, cost: int, rest: int | None) -> int | None:
        return None if rest is None else ((rest >> width) + cost << width) | (LETTERS.index(letter) + 1 << width - BITS) | (rest & letters) >> BITS

    def least(*ways: int | None) -> int | None:
        return min((w for w in ways if w is not None), default=None)

    def inserted(best: dict[str, int | None]) -> dict[str, int | None]:
        one = {at: least(best[at], via("I", INSERT, best[ADDED[at]])) for at in NEXT}
        return {at: least(best[at], via("I", INSERT, one[ADDED[at]])) for at in NEXT}

    best = inserted({"start": 0, "system": None, "user": None, "assistant": 0})
    for initial, fault in reversed(rows):
        ways = {}
        for at in NEXT:
            ways[at] = via("D", DELETE, best[at])
            if fault not in ("blank", "duplicate"):
                more = TRUNCATED if fault else 0
                kept = best[NEXT[at][initial]] if initial in NEXT[at] else None
                ways[at] = least(ways[at], via("K", more, kept), via("R", REROLE + more, best[ADDED[at]]))
        best = inserted(ways)
    way = best["start"]
    digits = (way >> shift & (1 << BITS) - 1 for shift in range(width - BITS, -1, -BITS))
    return way >> width, "".join(LETTERS[d - 1] for d in digits if d)


def examine(rows: list[tuple]) -> dict:
    """Faults and edits of one conversation from its (turn, initial, last character, hash) in order."""
    seen, marked = set(), []
    for _, initial, last, name in rows:
        fault = "blank" if not last else "duplicate" if name in seen else None if last in ".!?" else "truncated"
        seen.add(name)
        marked.append((initial, fault))
    turns = {r[0] for r in rows} - {None}
    cost, audit = cheapest(marked)
    return {
        "gaps": max(turns) - min(turns) + 1 - len(turns) if turns else 0, **{f: sum(x == f for _, x in marked) for f in FAULTS},
        "illegal": sum(a[0] + b[0] not in LEGAL for a, b in zip(marked, marked[1:])), "cost": cost, "audit": audit}


def by_conversation(batches):
    """(id, rows) for each run of rows that share their first column; rows come without it."""
    held, rows = None, []
    for batch in batches:
        for key, *row in zip(*(c.to_pylist() for c in batch.columns)):
            if rows and key != held:
                yield held, rows
                rows = []
            held = key
            rows.append(row)
    if rows:
        yield held, rows


def repair(turns: DataFrame, conversation: Column, turn: Column, role: Column, text: Column) -> tuple[DataFrame, DataFrame]:
    """Find the faults of conversations and repair them.  Returns two tables.

    - One row for each conversation: ``conversation``, ``gaps`` in its turn numbers, messages that are ``blank``, ``duplicate`` (role and text as before)
      or ``truncated`` (no ``.!?`` at the end), ``illegal`` pairs of neighbouring roles, ``cost``, and ``audit`` with a letter for each edit.
    - The repaired messages: ``conversation``, ``place`` from 0, ``role``, ``text``.  Those of a conversation follow each other in one partition.

    Messages are taken by ``turn``, null first, then by role and text.  Null roles and texts are empty.  An empty table gives two empty ones.
    Only marks of a few bytes are held for each message of a conversation; texts pass one at a time, however long a conversation is.
    """
    rows = turns.select(conversation.alias("conversation"), turn.cast("long").alias("turn"), F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text"))
    order = ["turn", "role", "text"]
    last = F.right(F.rtrim("text", F.lit(" \t\n\v\f\r")), F.lit(1))
    marks = rows.repartition("conversation").sortWithinPartitions("conversation", *order).select(
        "conversation", "turn", F.left("role", F.lit(1)), last, F.xxhash64("role", "text"))
    key = rows.schema[0]
    found = T._parse_datatype_string(", ".join(f"{n} long" for n in ("gaps", *FAULTS, "illegal", "cost")) + ", audit string")
    schema = T.StructType([key, *found])

    def plan(batches):
        found, size = [], 0
        for name, messages in by_conversation(batches):
            found.append({"conversation": name, **examine(messages)})
            size += len(messages)
            if size > 10_000:
                yield as_batch(found, schema)
                found, size = [], 0
        yield as_batch(found, schema)

    plans = materialize(marks.mapInArrow(plan, schema))
    # The letters of each conversation come just before its messages.
    both = plans.select("conversation", F.lit(0).alias("kind"), F.lit(None).cast("long").alias("turn"), F.lit("").alias("role"), F.col("audit").alias("text")).union(
        rows.select("conversation", F.lit(1), *order))
    out = T.StructType([key, *T._parse_datatype_string("place long, role string, text string")])
    repaired = both.repartition("conversation").sortWithinPartitions("conversation", "kind", *order).select("conversation", "kind", "role", "text").mapInArrow(
        lambda batches: edited(batches, out), out)
    return plans, repaired


def as_batch(rows: list[dict], schema: T.StructType) -> pa.RecordBatch:
    from pyspark.sql.pandas.types import to_arrow_schema

    return pa.RecordBatch.from_pylist(rows, to_arrow_schema(schema))


def edited(batches, schema: T.StructType):
    """Apply the letters of each conversation to the messages that follow them."""
    name, letters, at, place, where = None, "", 0, 0, "start"
    for batch in batches:
        out = []

        def add(role: str, text: str) -> None:
            nonlocal place, where
            out.append({"conversation": name, "place": place, "role": role, "text": text})
            place, where = place + 1, NEXT[where][role[0]]

        def insertions() -> None:
            nonlocal at
            while letters[at:at + 1] == "I":
                add(ADDED[where], "")
                at += 1

        for key, kind, role, text in zip(*(c.to_pylist() for c in batch.columns)):
            if kind == 0:
                name, letters, at, place, where = key, text, 0, 0, "start"
                insertions()
                continue
            letter = letters[at]
            at += 1
            if letter != "D":
                add(role if letter == "K" else ADDED[where], text)
            insertions()
        yield as_batch(out, schema)


def digests(repaired: DataFrame) -> DataFrame:
    """SHA-256 of each conversation's repaired messages as lines of ``role:text``, from a table that ``repair`` returned."""
    import hashlib

    schema = T.StructType([repaired.schema[0], T.StructField("repaired_sha256", T.StringType())])

    def run(batches):
        name, digest = None, None
        for batch in batches:
            out = []
            for key, place, role, text in zip(*(c.to_pylist() for c in batch.columns)):
                if place == 0:
                    if digest:
                        out.append({"conversation": name, "repaired_sha256": digest.hexdigest()})
                    name, digest = key, hashlib.sha256()
                digest.update(("\n" * (place > 0) + f"{role}:{text}").encode())
            yield as_batch(out, schema)
        if digest:
            yield as_batch([{"conversation": name, "repaired_sha256": digest.hexdigest()}], schema)

    return repaired.mapInArrow(run, schema)


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults, edits and digest of the repaired messages for every id in ``conversations`` (conv_id), also for those without messages."""
    plans, repaired = repair(turns, F.col("conv_id"), F.col("turn"), F.col("role"), F.col("text"))
    numbers = [c for c in plans.columns if c not in ("conversation", "audit")]
    key = F.col("conv_id").eqNullSafe(F.col("conversation"))
    found = conversations.select("conv_id").distinct().join(plans, key, "left").drop("conversation").join(digests(repaired), key, "left")
    return found.select(
        "conv_id", *[F.coalesce(n, F.lit(0)).alias(n) for n in numbers], F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))
