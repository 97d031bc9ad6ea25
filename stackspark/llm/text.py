"""Column expressions shared by the text operators.

A word is a run of characters other than space and the controls U+0009 to U+000D.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SPACE = " \\t-\\r"


def words(text: Column) -> Column:
    """The words of ``text`` in order; an empty array for null or blank text."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), f"[{SPACE}]+"), lambda w: w != "")


def word_count(text: Column) -> Column:
    """Number of words as a long: one mark is left for each run of word characters."""
    marks = F.regexp_replace(F.coalesce(text, F.lit("")), f"[^{SPACE}]+", "\u0001")
    return F.length(F.regexp_replace(marks, f"[{SPACE}]+", "")).cast("long")


def count_of(text: Column, char_class: str) -> Column:
    """Number of characters (code points) of ``text`` inside a regular-expression class body."""
    return F.length(F.regexp_replace(F.coalesce(text, F.lit("")), f"[^{char_class}]+", "")).cast("long")


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` evaluated once, however often the body reads it."""
    return F.transform(F.array(value), body)[0]
