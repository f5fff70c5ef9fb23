"""Queries over a folder of tables that apply the text operators to whole corpora."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklens.llm import bpe, decontamination, language, licenses, near_duplicates, passages, quality, token_files, toxicity
from ticklens.llm.grouping import join_small
from ticklens.llm.storage import new_folder

#: Rows whose hash leaves this remainder are kept out of training, to measure on.
HELD_OUT = "crc32(cast(doc_id as string)) % 5 = 0"
END_OF_TEXT = 2
#: The least quality score of a text worth keeping: a good text lost costs more than a poor one kept.
GOOD = 0.3


def table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir.rstrip('/')}/{name}.parquet")


def vocabulary(name: str) -> str:
    """The content of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def _held_out() -> F.Column:
    return F.coalesce(F.expr(HELD_OUT), F.lit(False)).alias("held_out")


def tokenized_corpus(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token files of all documents, read back: where each begins, its length and a checksum of its ids."""
    folder, definition = new_folder(spark, "tokens"), vocabulary("word_bpe_49k.json")
    token_files.write_tokens(table(spark, sf_dir, "documents"), definition, END_OF_TEXT, folder)
    read = token_files.read_tokens(spark, folder, definition).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return token_files.with_starts(read, token_files.shard_starts(spark, folder)).select("doc_id", "start", "n_tokens", "ids_crc32")


def license_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The licences that each document names or quotes."""
    return licenses.scan_licenses(table(spark, sf_dir, "documents"))


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A toxicity score for each document, from a model that never saw the held-out ones."""
    documents = table(spark, sf_dir, "documents")
    labels = table(spark, sf_dir, "labels").select("doc_id", "toxic")
    network = toxicity.learn(join_small(documents.where(f"not ({HELD_OUT})"), labels, "doc_id"))
    scored = toxicity.score(documents.select("doc_id", "text"), network)
    return scored.select("doc_id", _held_out(), F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A quality score for each document, from a model that never saw the held-out ones."""
    documents = table(spark, sf_dir, "documents").select("doc_id", "text")
    trees = quality.learn(documents, table(spark, sf_dir, "labels").where(f"not ({HELD_OUT})"))
    scored = quality.score(documents, trees)
    return scored.select("doc_id", _held_out(), F.col("quality").alias("score"), (F.col("quality") >= GOOD).cast("int").alias("predicted"))


def byte_pair_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Checksums of every document's token ids and of the text decoded from them."""
    definition = vocabulary("byte_bpe_50k.json")
    tokens = bpe.encode(table(spark, sf_dir, "documents").select("doc_id", "text"), definition).drop("text")
    ids = F.array_join(F.col("ids").cast("array<string>"), ",")
    digested = tokens.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"), "ids")
    return bpe.decode(digested, definition).select("doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of each document, from a model that never saw the held-out ones."""
    documents = table(spark, sf_dir, "documents")
    model = language.learn(documents.where(f"not ({HELD_OUT})"))
    found = language.identify(documents.select("doc_id", "text"), model)
    return found.select("doc_id", _held_out(), "lang_pred", F.col("lang_score").alias("score"))


def benchmark_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of each document lie in benchmark passages, and of which items."""
    found = decontamination.find_passages(table(spark, sf_dir, "documents"), table(spark, sf_dir, "benchmark"))
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s.end - s.start)
    return found.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"), F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated")
    )


def similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return near_duplicates.near_duplicates(table(spark, sf_dir, "documents"))


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of each document without the passages that occur elsewhere too."""
    kept = passages.remove_repeats(table(spark, sf_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
