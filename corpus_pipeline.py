"""Prepare a corpus for training: filter, de-duplicate, mix and encode the table of documents.

Each stage takes (spark, docs, root) and returns a table that is written before the next one reads it.
All but the last return the columns of documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stackspark.llm import bpe, jaccard_join, mixing, quality_rules, repeated_strings
from stackspark.llm.queries import SOURCE_WEIGHTS
from stackspark.llm.text import SPACE, word_count
from stackspark.operators.common import materialize
from stackspark.sources.tables import read_table


def filter_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the documents that the voting rules find good.  Empty ones go; equal texts share their fate, as the verdict depends on the text alone."""
    name = F.xxhash64(F.coalesce("text", F.lit("")))
    judged = quality_rules.judge(docs, F.col("text"), {"_text": name})
    rejected = materialize(judged.filter("NOT kept").select("_text").distinct())
    return docs.join(jaccard_join.beside(rejected), name == F.col("_text"), "left_anti").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Of each group of similar documents keep the one with the smallest id.  Rows of one id are one document; documents without words stay."""
    groups = jaccard_join.similar(docs, F.col("doc_id"), F.col("text"))
    return docs.join(groups.filter("component_id != doc_id").select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def cut_repeated_strings(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut passages that an earlier document has.  A document stays even if nothing of its text does, and so do characters of which a passage has only some bytes."""
    others = {c: F.col(f"`{c}`") for c in docs.columns if c not in ("doc_id", "text", "n_chars")}
    cut = repeated_strings.remove_repeats(docs, F.col("doc_id"), F.col("text"), others, whole_characters=True)
    return cut.withColumn("text", F.col("kept").cast("string")).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeat, cut short or leave out documents so that the sources reach their weights, in the order of the mix.

    A source's last document may be cut after the words that are still wanted.  Documents without words take no part.
    """
    numbered = materialize(docs.withColumn("_number", F.monotonically_increasing_id()))
    rows, taken = mixing.mix(numbered, F.col("source"), word_count(F.col("text")), {"_number": F.col("_number")}, SOURCE_WEIGHTS, shuffled_by=[F.col("doc_id"), F.col("text")])
    uses = taken.groupBy("row", "pass").agg(F.min("slot").alias("_slot"), F.sum("taken").alias("_taken"))
    copies = rows.select("row", "_number", "size").join(uses, "row").select("_number", "_slot", "_taken", (F.col("_taken") == F.col("size")).alias("_whole"))
    start = F.regexp_extract("text", f"^[{SPACE}]*", 0)
    parts = F.split(F.substr("text", F.length(start) + 1), f"(?<=[{SPACE}])(?=[^{SPACE}])")
    text = F.when(F.col("_whole"), F.col("text")).otherwise(F.concat(start, F.array_join(F.slice(parts, 1, F.col("_taken").cast("int")), "")))
    return (
        numbered.join(copies, "_number").withColumn("text", text).withColumn("n_chars", F.length("text").cast("long"))
        .repartitionByRange("_slot").sortWithinPartitions("_slot", "doc_id", F.xxhash64("text"), "_whole").select(docs.columns)
    )


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of every text, with the vocabulary in TOKENIZER_DIR; null texts have none."""
    vocabulary = bpe.Vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return bpe.encode(docs, F.col("text"), {"doc_id": F.col("doc_id"), "source": F.col("source")}, vocabulary)


STAGES = [
    ("quality rules", filter_quality),
    ("n-gram Jaccard join", drop_near_duplicates),
    ("suffix-array dedup", cut_repeated_strings),
    ("mixing sources", mix_sources),
    ("BPE encoding", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents of ``root``; returns the encoded mix."""
    docs = read_table(spark, root, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, root))
    return docs
