"""Quality filtering by weak supervision: rules vote or abstain, and their accuracies are estimated from all texts."""

from __future__ import annotations

from functools import reduce
from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stackspark.llm.text import SPACE, count_of, let, words
from stackspark.operators.common import materialize

WINDOW = 8  # words in a window that is looked up elsewhere in its text
SYMBOLS = "#*$%&|<>"
STEPS = 30
CLOSE = 1e-4


def window_keys(tokens: Column, key) -> Column:
    """``key(slice)`` for each window of WINDOW words; empty for shorter texts."""
    return F.when(F.size(tokens) >= WINDOW, F.transform(
        F.sequence(F.lit(1), F.greatest(F.size(tokens) - WINDOW + 1, F.lit(1))), lambda i: key(F.slice(tokens, i, WINDOW)),
    )).otherwise(F.array())


def covered_by_repeats(tokens: Column) -> Column:
    """Words inside windows that occur at least twice.

    Windows are sorted as (text, position); equal neighbours are repeats.  Each repeat adds the
    words up to the next repeat's start, WINDOW at most.
    """
    spelled = F.transform(window_keys(tokens, lambda w: F.array_join(w, " ")), lambda w, i: F.struct(w.alias("w"), i.alias("i")))

    def starts(s: Column) -> Column:
        same = lambda k, j: F.get(s, k)["w"].eqNullSafe(F.get(s, j)["w"])
        return F.sort_array(F.transform(F.filter(
            F.transform(s, lambda e, k: F.struct(e["i"].alias("i"), (same(k, k - 1) | same(k, k + 1)).alias("twice"))),
            lambda e: e["twice"]), lambda e: e["i"]))

    def total(p: Column) -> Column:
        return F.aggregate(
            F.transform(p, lambda at, k: F.least(F.lit(WINDOW), F.coalesce(F.get(p, k + 1) - at, F.lit(WINDOW)))),
            F.lit(0).cast("long"), lambda a, b: a + b)

    return let(let(F.sort_array(spelled), starts), total)


def repeated_words(tokens: Column) -> Column:
    """Words in windows found twice or more.  Hashes screen out the texts without any repeat, so only the others are sorted."""
    hashes = window_keys(tokens, F.xxhash64)
    none = let(hashes, lambda h: F.size(F.array_distinct(h)) == F.size(h))
    return F.when(none, F.lit(0).cast("long")).otherwise(covered_by_repeats(tokens))


def measures(text: Column) -> Column:
    """The counts that the rules judge, as one struct; a null text counts as empty."""
    whole = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(whole, "\n"), lambda x: F.trim(F.translate(x, "\t\x0b\x0c\r", "    ")) != "")
    return let(words(text), lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.length(F.regexp_replace(whole, f"[{SPACE}]+", "")).cast("long").alias("word_chars"),
        count_of(whole, SYMBOLS).alias("n_symbols"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        repeated_words(w).alias("n_repeat_words"),
        F.size(lines).cast("long").alias("n_lines"),
        count_of(whole, "\\p{Lu}").alias("n_capitals"),
        count_of(whole, "!?").alias("n_shouts"),
        count_of(whole, "\\p{L}").alias("n_letters"),
        count_of(whole, "\\p{N}").alias("n_digits"),
    ))


def base_failed() -> Column:
    """Too short, or too much of the text repeats itself: no vote can save these."""
    return (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))


def votes() -> dict[str, Column]:
    """One column for each rule: 1 (good), -1 (bad) or 0 (abstains).

    A rule gives its measure, the unit it is divided by, the share up to which the text looks good and the share from
    which it looks bad.  Between the two, and where the unit is 0, it abstains.
    """
    shares = {
        "symbols": ("n_symbols", "n_words", 0.02, 0.15),
        "symbol_chars": ("n_symbols", "word_chars", 0.005, 0.05),
        "capitals": ("n_capitals", "n_letters", 0.15, 0.5),
        "shouts": ("n_shouts", "n_words", 0.05, 0.3),
        "other_chars": ("word_chars - n_letters", "word_chars", 0.08, 0.2),
        "digits": ("n_digits", "word_chars", 0.1, 0.3),
        "repeated_lines": ("n_dup_lines", "n_lines", 0.05, 0.3),
        "repeated_words": ("n_repeat_words", "n_words", 0.02, 0.15),
    }
    return {
        name: F.expr(f"CASE WHEN {unit} = 0 THEN 0 WHEN {n} <= {good} * ({unit}) THEN 1 WHEN {n} >= {bad} * ({unit}) THEN -1 ELSE 0 END")
        for name, (n, unit, good, bad) in shares.items()
    }


def log_odds(names: list[str], prior: float, chance: dict) -> Column:
    """Log odds of good quality given the votes; ``chance[name, vote]`` is (given good, given bad)."""
    terms = [F.lit(log(prior / (1 - prior)))]
    for name in names:
        good, bad = (log(chance[name, v][0] / chance[name, v][1]) for v in (1, -1))
        terms.append(F.when(F.col(name) == 1, good).when(F.col(name) == -1, bad).otherwise(0.0))
    return reduce(lambda a, b: a + b, terms)


def estimate(patterns: DataFrame, names: list[str]) -> tuple[float, dict]:
    """Expectation-maximisation over the counted vote patterns (columns ``names`` and ``n``).

    Each class has its own chance for a voting rule to vote good or bad; abstentions say nothing.
    The patterns number 3 ** rules at most, whatever the size of the corpus, and each step is one
    aggregation that brings back a few sums.  Counts are smoothed by one vote each way.
    """
    prior, chance = 0.8, {(n, v): ((0.95, 0.5) if v == 1 else (0.05, 0.5)) for n in names for v in (1, -1)}
    for _ in range(STEPS):
        good = patterns.withColumn("_good", F.col("n") / (1 + F.exp(-log_odds(names, prior, chance))))
        sums = [F.sum("_good").alias("good"), F.sum("n").alias("all")]
        for n in names:
            for v in (1, -1):
                hit = F.col(n) == v
                sums += [F.sum(F.when(hit, F.col("_good")).otherwise(0.0)).alias(f"{n}{v}g"), F.sum(F.when(hit, F.col("n")).otherwise(0)).alias(f"{n}{v}a")]
        row = good.agg(*sums).first()
        if not row["all"]:
            return prior, chance
        was, prior = prior, (row["good"] + 1) / (row["all"] + 2)
        for n in names:
            g = {v: row[f"{n}{v}g"] + 1 for v in (1, -1)}
            b = {v: row[f"{n}{v}a"] - row[f"{n}{v}g"] + 1 for v in (1, -1)}
            for v in (1, -1):
                chance[n, v] = (g[v] / sum(g.values()), b[v] / sum(b.values()))
        if abs(prior - was) < CLOSE:
            break
    return prior, chance


def judge(docs: DataFrame, text: Column, keep: dict[str, Column], threshold: float = 0.5) -> DataFrame:
    """Measure every text, let the rules vote, and keep those whose posterior quality reaches ``threshold``.

    Returns the ``keep`` columns, the measures, ``base_failed``, ``quality`` (posterior
    probability) and ``kept``.  Texts that fail the base rules are never kept and take no
    part in the estimate.  Null and empty texts have no words and fail; repeated rows are
    judged alike; an empty table gives an empty result.  Texts are read once and never
    shuffled; their measures are written under the session's checkpoint folder.
    """
    names = list(votes())
    kept_columns = {f"_keep{i}": n for i, n in enumerate(keep)}
    measured = docs.select(*[keep[n].alias(k) for k, n in kept_columns.items()], measures(text).alias("_m")).select(*kept_columns, "_m.*")
    voted = materialize(measured.withColumn("base_failed", base_failed()).withColumns(votes()))
    patterns = materialize(voted.filter(~F.col("base_failed")).groupBy(*names).agg(F.count("*").alias("n")).coalesce(1))
    prior, chance = estimate(patterns, names)
    quality = 1 / (1 + F.exp(-log_odds(names, prior, chance)))
    out = voted.withColumn("quality", quality).withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= threshold))
    return out.select(*[F.col(k).alias(n) for k, n in kept_columns.items()],
                      "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "quality", "kept")
