"""A training corpus from raw documents: languages, near copies, repeated passages, benchmarks, tokens.

Each stage takes what the one before it kept and returns the columns of documents; the last
returns token ids. Every stage's result is a Parquet table in the shared folder, so a lost executor
costs at most the stage that is running.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklens.llm import bpe, decontamination, language, near_duplicates, passages
from ticklens.llm.grouping import join_small
from ticklens.llm.queries import table, vocabulary
from ticklens.llm.storage import stored

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts without a language (no letters at all); name the language of the others."""
    found = language.identify(docs.select(*COLUMNS), language.learn(docs))
    return found.where(F.col("lang_pred") != language.UNKNOWN).withColumn("lang", F.col("lang_pred")).select(*COLUMNS)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the least id of each group of near copies; of rows that share this id, one."""
    groups = near_duplicates.near_duplicates(docs)
    spare = groups.where("doc_id is null or doc_id != component_id").select("doc_id").distinct()
    kept = join_small(docs.select(*COLUMNS), stored(spare, "near_copies"), "doc_id", "left_anti")
    again = stored(kept.groupBy("doc_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("doc_id"), "repeated_ids")
    repeated = join_small(kept, again, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return join_small(kept, again, "doc_id", "left_anti").unionByName(repeated)


def without_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that occur elsewhere too; drop documents of which nothing but white space is left."""
    kept = passages.remove_repeats(docs.select(*COLUMNS))
    text = F.when(F.col("n_removed") == 0, F.col("text")).otherwise(F.try_validate_utf8(F.col("kept").cast("string")))
    text = F.coalesce(text, F.make_valid_utf8(F.col("kept").cast("string")))
    cut = kept.withColumn("text", text).withColumn("n_chars", F.length("text").cast("long"))
    return cut.where((F.col("n_removed") == 0) | (F.trim("text") != "")).select(*COLUMNS)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    found = decontamination.find_passages(docs, table(spark, sf_dir, "benchmark"))
    return join_small(docs.select(*COLUMNS), stored(found.where(F.size("items") > 0).select("doc_id").distinct(), "contaminated"), "doc_id", "left_anti")


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, with its language and source."""
    encoded = bpe.encode(docs.select("doc_id", "lang", "source", "text"), vocabulary("byte_bpe_50k.json")).drop("text")
    return encoded.withColumn("n_tokens", F.size("ids").cast("long"))


STAGES = [
    ("language ID", known_language),
    ("n-gram Jaccard join", one_of_each_group),
    ("suffix-array dedup", without_repeats),
    ("benchmark decontamination", without_benchmarks),
    ("BPE encoding and decoding", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages in order over the documents of ``sf_dir``."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
