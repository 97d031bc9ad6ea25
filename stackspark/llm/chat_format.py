"""Write conversations in a chat template, with attachments as placeholders and a loss mask, and read them back.

A message is a list of typed parts.  Each part is visited by its type: text is escaped, so that it cannot end a turn or pass for a
placeholder; an image, a piece of audio or a document leaves a placeholder, in its place among the texts, and an
entry in the list of attachments that says what the placeholder stands for and how many tokens it will take.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
PART = "struct<type: string, text: string, ref: string, width: int, height: int, seconds: double, pages: int>"
#: Tokens that an attachment takes in place of its placeholder.
TOKENS: dict[str, Callable[[Column], Column]] = {
    "image": lambda part: F.ceil(part["width"] / 28) * F.ceil(part["height"] / 28),
    "audio": lambda part: F.ceil(part["seconds"] * 25),
    "document": lambda part: part["pages"].cast("long") * 1000,
}
ROLE_ESCAPES = [("%", "%25"), ("\n", "%0A"), ("<", "%3C")]


def escape(text: Column) -> Column:
    """Put a backslash into every ``<|``, and one more where there are some already."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", "<$1|")


def text_part(text: Column) -> Column:
    """A message of one text."""
    return F.array(F.struct(F.lit("text").alias("type"), text.alias("text"), *[F.lit(None).alias(n) for n in ("ref", "width", "height", "seconds", "pages")])).cast(f"array<{PART}>")


def visit(part: Column, trained: Column, tokens: dict[str, Callable[[Column], Column]]) -> Column:
    """What one part adds to the output, whether the loss covers it, and its attachment (null for text)."""
    kind = F.when(part["type"].isin(*tokens), part["type"]).otherwise("attachment")
    size = F.lit(None).cast("long")
    for name, count in tokens.items():
        size = F.when(part["type"] == name, count(part).cast("long")).otherwise(size)
    is_text = F.coalesce(part["type"], F.lit("text")) == "text"
    return F.struct(
        F.when(is_text, escape(F.coalesce(part["text"], F.lit("")))).otherwise(F.concat(F.lit("<|"), kind, F.lit("|>"))).alias("text"),
        (is_text & trained).alias("loss"),
        F.when(~is_text, F.struct(kind.alias("type"), part["ref"].alias("ref"), F.coalesce(size, F.lit(0)).alias("tokens"))).alias("attachment"))


def format_chats(turns: DataFrame, conversation: Column, turn: Column, role: Column, parts: Column, tokens: dict[str, Callable[[Column], Column]] = TOKENS) -> DataFrame:
    """One row for each conversation: ``conversation``, ``segments`` (text, loss), ``attachments`` (type, ref, tokens) and their ``attached_tokens``.

    The texts of the segments, joined, are the formatted conversation; the loss covers what assistants say.  The n-th placeholder stands
    for the n-th attachment.  ``parts`` has the fields of PART.  Parts without a type are text, those of an unknown type
    are attachments of no tokens.  Null roles, texts and lists of parts are empty.  Messages follow each other by ``turn``, null first; those of
    one turn by role and content, and repeated rows are repeated messages.  An empty table has no conversations.
    """
    name = F.coalesce(role, F.lit(""))
    head = name
    for plain, escaped in ROLE_ESCAPES:
        head = F.replace(head, F.lit(plain), F.lit(escaped))
    seen = F.transform(F.coalesce(parts, F.array().cast(f"array<{PART}>")), lambda part: visit(part, name == "assistant", tokens))
    rows = turns.select(conversation.alias("conversation"), turn.alias("turn"), head.alias("head"), seen.alias("parts"))
    grouped = rows.groupBy("conversation").agg(F.sort_array(F.collect_list(F.struct("turn", "head", "parts"))).alias("turns"))
    mark = lambda text: F.struct(text.alias("text"), F.lit(False).alias("loss"))
    segments = F.flatten(F.transform("turns", lambda t: F.concat(
        F.array(mark(F.concat(F.lit(START), t["head"], F.lit("\n")))),
        F.transform(t["parts"], lambda part: F.struct(part["text"].alias("text"), part["loss"].alias("loss"))),
        F.array(mark(F.lit(END + "\n"))))))
    attachments = F.flatten(F.transform("turns", lambda t: F.array_compact(F.transform(t["parts"], lambda part: part["attachment"]))))
    return grouped.select("conversation", segments.alias("segments"), attachments.alias("attachments")).withColumn(
        "attached_tokens", F.aggregate("attachments", F.lit(0).cast("long"), lambda total, x: total + x["tokens"]))


def formatted(segments: Column) -> Column:
    """The formatted conversation as one string."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def read_turns(text: Column, kinds: list[str] = [*TOKENS, "attachment"]) -> Column:
    """The turns of a formatted conversation: their roles and parts, an array of texts and placeholders in which only texts are unescaped."""
    holder = rf"<\|(?:{'|'.join(kinds)})\|>"
    turns = F.split(text, r"<\|im_end\|>\n")

    def turn(raw: Column) -> Column:
        role = F.substring_index(raw, "\n", 1)
        body = F.substr(raw, F.length(role) + 2)
        name = F.substr(role, F.lit(len(START) + 1))
        for plain, escaped in reversed(ROLE_ESCAPES):
            name = F.replace(name, F.lit(escaped), F.lit(plain))
        parts = F.filter(F.split(body, f"(?={holder})|(?<={holder})"), lambda x: x != "")
        return F.struct(name.alias("role"), F.transform(parts, lambda x: F.struct(
            (~F.startswith(x, F.lit("<|"))).alias("is_text"), F.when(F.startswith(x, F.lit("<|")), x).otherwise(unescape(x)).alias("text"))).alias("parts"))

    return F.transform(F.slice(turns, F.lit(1), F.size(turns) - 1), turn)


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations (conv_id, turn, role, text) and describe them by what is read back from the output.

    ``turns_sha256`` covers role and text of all turns, ``loss_sha256`` and ``loss_chars`` the text under the loss mask.
    """
    chats = format_chats(turns, F.col("conv_id"), F.col("turn"), F.col("role"), text_part(F.col("text")))
    said = F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"]))
    read = chats.select(F.col("conversation").alias("conv_id"), formatted(F.col("segments")).alias("chat"), F.array_join(said, "").alias("loss"))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), F.array_join(t["parts"]["text"], ""), F.lit("\n")))
    return read.withColumn("turns", read_turns(F.col("chat"))).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"), F.length("chat").cast("long").alias("formatted_chars"))
