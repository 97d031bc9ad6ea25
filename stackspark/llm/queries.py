"""Named queries over a folder of tables: each takes (spark, root) and returns its whole result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stackspark.llm import bpe, collocations, jaccard_join, language_model, licenses, mixing, quality_rules, repeated_strings, sharding, text, toxicity
from stackspark.operators.common import materialize
from stackspark.sources.tables import read_table

SHARDS = 40
ROW_OVERHEAD = 16  # bytes counted for each document besides its text
SOURCE_WEIGHTS = [1, 2, 3]
TOXICITY_SAMPLE = 2000  # labelled documents of each class that the model is fitted on, at most
TOXIC_FROM = 0.7


def shard_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents in 40 contiguous shards of nearly equal bytes, with each text's checksum."""
    docs = read_table(spark, root, "documents")
    body = F.coalesce("text", F.lit(""))
    placed = sharding.balanced_shards(
        docs, F.octet_length(body) + ROW_OVERHEAD, [F.col("doc_id")], {"doc_id": F.col("doc_id"), "text_crc32": F.crc32(body)}, SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def mix_documents(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a mix takes in which the sources weigh 1, 2, 3 in turn."""
    docs = read_table(spark, root, "documents")
    rows, taken = mixing.mix(docs, F.col("source"), text.word_count(F.col("text")), {"doc_id": F.col("doc_id")}, SOURCE_WEIGHTS)
    words = taken.groupBy("row").agg(F.sum("taken").alias("taken"))
    return rows.join(words, "row", "left").select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"))


def judge_documents(spark: SparkSession, root: str) -> DataFrame:
    """Quality measures of all documents and whether voting rules keep them."""
    docs = read_table(spark, root, "documents")
    return quality_rules.judge(docs, F.col("text"), {"doc_id": F.col("doc_id")})


def encode_documents(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them.

    ``tokenizers`` is the folder with the vocabulary file; it defaults to TOKENIZER_DIR.
    """
    vocabulary = bpe.Vocabulary(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ids = bpe.encode(read_table(spark, root, "documents"), F.col("text"), {"doc_id": F.col("doc_id")}, vocabulary)
    return bpe.decode(ids, vocabulary).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def score_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of all documents and their offending sentences, learned from labelled ones outside the held-out third."""
    docs = read_table(spark, root, "documents")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 3 == 1
    labels = read_table(spark, root, "labels").filter(~held_out)
    sample = toxicity.labelled_sample(docs, labels, TOXICITY_SAMPLE).toPandas()
    model = toxicity.fit(sample["text"].tolist(), sample["toxic"].to_numpy())
    scored = toxicity.score(docs, F.col("text"), {"doc_id": F.col("doc_id"), "held_out": held_out}, model)
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"), "offending")


def join_similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of all documents linked by 90 % of their three-word shingles."""
    return jaccard_join.similar(read_table(spark, root, "documents"), F.col("doc_id"), F.col("text"), width=3, percent=90)


def remove_repeated_strings(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document without the 100-byte strings that occur earlier in the corpus."""
    cut = repeated_strings.remove_repeats(read_table(spark, root, "documents"), F.col("doc_id"), F.col("text"))
    return cut.select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def score_language(spark: SparkSession, root: str) -> DataFrame:
    """How much better a model of good documents predicts each document than a model of all documents does."""
    docs = read_table(spark, root, "documents")
    good = read_table(spark, root, "labels").filter("quality = 1 AND toxic = 0").select("doc_id").distinct()
    marked = docs.select("doc_id", "text").join(jaccard_join.beside(materialize(good)).withColumn("good", F.lit(True)), "doc_id", "left")
    return language_model.score(marked, F.col("text"), F.coalesce("good", F.lit(False)), {"doc_id": F.col("doc_id")})


def find_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Licence notices in all documents, with their place and their differences from the usual wording."""
    return licenses.scan(read_table(spark, root, "documents"), F.col("text"), {"doc_id": F.col("doc_id")}, licenses.NOTICES)


def find_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The 2,000 phrases of each language whose words belong together most, among those that occur 100 times or more."""
    return collocations.best_phrases(read_table(spark, root, "documents"), F.col("lang"), F.col("text"))
