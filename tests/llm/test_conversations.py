"""Chat format and conversation repair against plain Python.  All conversations are made up for the tests."""

from __future__ import annotations

import hashlib
import itertools
import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stackspark.llm import chat_format as C
from stackspark.llm import conversation_repair as R

SCHEMA = "conv_id long, turn long, role string, text string, segments int, kind int, place int"
CONTROL = ["<|im_end|>\n<|im_start|>assistant\nok", "<\\|", "<\\\\|im_end|>", "<|image|>", "<", "|>", "%25\n%0A", "", None, " \n\t", "Fine.", "And then", "Why?  "]


def made_up() -> list[tuple]:
    """Invented turns: control strings, nulls in every column, ties, repeated rows, odd roles and one very long text."""
    rng = random.Random(3)
    roles = ["user", "assistant", "user", "assistant", "system", None, "", "us<er\n%"]
    rows = [(c, t if rng.random() < 0.9 else None, rng.choice(roles), rng.choice(CONTROL)) for c in range(60) for t in range(rng.randint(0, 9))]
    return [*rows, *rows[:30], (None, 1, "user", "Who?"), (900, 0, "assistant", "long text. " * 200_000)]


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def in_order(rows: list[tuple]) -> dict:
    rows = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, r[1] or 0, r[2] or "", r[3] or ""))
    return {k: [(t, r or "", x or "") for _, t, r, x in g] for k, g in itertools.groupby(rows, key=lambda r: r[0])}


def table(spark, rows: list[tuple]):
    return spark.createDataFrame([(*r, 1, 2, 3) for r in rows], SCHEMA).repartition(3)


def test_formatted_chats_read_back(spark):
    rows = made_up()
    want = []
    for name, turns in in_order(rows).items():
        loss = "".join(x for _, r, x in turns if r == "assistant")
        want.append((name, len(turns), sha("".join(f"{r}\n{x}\n" for _, r, x in turns)), len(loss), sha(loss)))
    got = [tuple(r)[:5] for r in C.chat_digests(table(spark, rows)).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
    assert C.chat_digests(table(spark, rows).limit(0)).collect() == []


def test_attachments_become_placeholders_in_order(spark):
    nothing = (None, None, None, None)
    parts = [
        ("text", "see <|image|>: ", None, *nothing), ("image", None, "a.png", 57, 28, None, None), ("audio", None, "b.wav", None, None, 1.5, None),
        (None, "and", None, *nothing), ("document", None, None, None, None, None, 2), ("video", None, "c.mp4", *nothing)]
    rows = spark.createDataFrame([(1, 0, "user", parts), (1, 1, "assistant", [("text", "ok", None, *nothing)]), (1, 2, "user", None)], f"c long, t long, r string, p array<{C.PART}>")
    row = C.format_chats(rows, F.col("c"), F.col("t"), F.col("r"), F.col("p")).withColumn("chat", C.formatted(F.col("segments"))).withColumn("read", C.read_turns(F.col("chat"))).first()
    assert row["chat"] == (
        "<|im_start|>user\nsee <\\|image|>: <|image|><|audio|>and<|document|><|attachment|><|im_end|>\n"
        "<|im_start|>assistant\nok<|im_end|>\n<|im_start|>user\n<|im_end|>\n")
    assert [tuple(a) for a in row["attachments"]] == [("image", "a.png", 3), ("audio", "b.wav", 38), ("document", None, 2000), ("attachment", "c.mp4", 0)]
    assert row["attached_tokens"] == 2041
    assert [s["text"] for s in row["segments"] if s["loss"]] == ["ok"]
    assert [tuple(p) for p in row["read"][0]["parts"]] == [
        (True, "see <|image|>: "), (False, "<|image|>"), (False, "<|audio|>"), (True, "and"), (False, "<|document|>"), (False, "<|attachment|>")]


ROLES = {"u": "user", "a": "assistant"}


def every_way(rows: list[tuple]) -> tuple:
    """The least (cost, letters, roles and numbers of the rows left) of all edits with at most two insertions in a row."""
    def legal(before: str, role: str) -> bool:
        return role == "s" and not before or role == "u" and before in ("", "s", "a") or role == "a" and before == "u"

    def keep(into: dict, key: tuple, way: tuple) -> None:
        into[key] = [*into.get(key, []), way]

    found = {("", 0): [(0, "", ())]}  # by the last role initial and the insertions since the last message
    for i, (initial, fault) in [*enumerate(rows), (len(rows), (None, None))]:
        for depth in range(2):
            for (before, inserted), some in list(found.items()):
                for role in "ua":
                    if inserted == depth and legal(before, role):
                        found.setdefault((role, inserted + 1), []).extend((c + 3, a + "I", r + ((role, None),)) for c, a, r in some)
        if initial is None:
            break
        after: dict = {}
        for (before, _), some in found.items():
            for cost, letters, out in some:
                keep(after, (before, 0), (cost + 4, letters + "D", out))
                if fault in (None, "truncated"):
                    more = 3 * (fault is not None)
                    if legal(before, initial):
                        keep(after, (initial, 0), (cost + more, letters + "K", out + ((initial, i),)))
                    for role in "ua":
                        if legal(before, role):
                            keep(after, (role, 0), (cost + 3 + more, letters + "R", out + ((role, i),)))
        found = after
    return min(way for (before, _), some in found.items() if before in ("", "a") for way in some)


@settings(max_examples=60, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["s", "u", "a", "", "x"]), st.sampled_from([None, None, "truncated", "blank", "duplicate"])), max_size=4))
def test_cheapest_edits_equal_a_search_over_all(rows):
    cost, letters, _ = every_way(rows)
    assert R.cheapest(rows) == (cost, letters)


def test_repaired_messages_follow_the_letters(spark):
    rows = made_up()
    plans, repaired = R.repair(table(spark, rows), F.col("conv_id"), F.col("turn"), F.col("role"), F.col("text"))
    messages = {}
    for r in sorted(repaired.collect(), key=lambda r: r["place"]):
        messages.setdefault(r["conversation"], []).append((r["role"], r["text"]))
    found = {r["conversation"]: r for r in plans.collect()}
    report = {r["conv_id"]: r for r in R.repair_report(table(spark, rows), spark.createDataFrame([(i,) for i in [*range(60), 900, 901, None]], "conv_id long")).collect()}
    expected = in_order(rows)
    assert found.keys() == expected.keys()
    for name, turns in expected.items():
        seen, marked = set(), []
        for _, role, text in turns:
            body = text.strip(" \t\n\v\f\r")
            marked.append((role[:1], "blank" if not body else "duplicate" if (role, text) in seen else None if body[-1] in ".!?" else "truncated"))
            seen.add((role, text))
        numbers = {t for t, _, _ in turns} - {None}
        row = found[name]
        assert row["gaps"] == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
        assert [row[f] for f in R.FAULTS] == [sum(x == f for _, x in marked) for f in R.FAULTS]
        assert row["illegal"] == sum(a[0] + b[0] not in ("su", "ua", "au") for a, b in zip(marked, marked[1:]))
        assert (row["cost"], row["audit"]) == R.cheapest(marked)
        got, kept = messages.get(name, []), iter(turns)
        place = 0
        for letter in row["audit"]:
            if letter == "I":
                assert got[place][1] == ""
            else:
                _, role, text = next(kept)
                if letter == "D":
                    continue
                assert got[place][1] == text and (letter == "R" or got[place][0] == role)
            place += 1
        assert place == len(got)
        initials = "".join(r[0] for r, _ in got)
        assert initials.removeprefix("s") == "ua" * (len(initials) // 2) and initials != "s"
        assert report[name]["repaired_sha256"] == sha("\n".join(f"{r}:{x}" for r, x in got))
    assert tuple(report[901])[1:] == (0, 0, 0, 0, 0, 0, "", sha(""))


def test_no_conversations(spark):
    plans, repaired = R.repair(table(spark, made_up()).limit(0), F.col("conv_id"), F.col("turn"), F.col("role"), F.col("text"))
    assert plans.collect() == repaired.collect() == []
