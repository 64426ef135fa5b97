"""The operators of this package applied to the stored tables.

Every job takes the session and the folder that holds ``<table>.parquet`` and
works on all rows and whole texts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.llm import decontamination, fuzzy_lines, language, mixing, near_vectors, personal_data, quality, repeated_passages, resampling, secret_scan, simhash, token_files
from starhouse.sources.tables import read_table

#: The id that ends each document in token files.
END_ID = 2


def _fold(doc_id: str, folds: int):
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's SimHash and the near-duplicate group it belongs to."""
    return simhash.near_duplicates(read_table(spark, tables_dir, "documents"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents that contain an item of the benchmark, and which."""
    return decontamination.benchmark_matches(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's language, learned from the documents that are not held out."""
    docs = read_table(spark, tables_dir, "documents")
    trees = language.learn_languages(docs.where(_fold("doc_id", 4) != 2))
    return language.with_language(docs.select("doc_id", (_fold("doc_id", 4) == 2).alias("held_out"), "text"), trees).drop("text")


def document_tokens(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents as token ids, read the files back and list each document's ids."""
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return token_files.read_documents(token_files.write_tokens(read_table(spark, tables_dir, "documents"), tokenizer, END_ID))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix with weights 5, 2 and 1 takes."""
    return mixing.mix_sources(read_table(spark, tables_dir, "documents"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's quality score, learned from the labels that are not held out."""
    docs = read_table(spark, tables_dir, "documents")
    labels = read_table(spark, tables_dir, "labels").where(_fold("doc_id", 3) != 1)
    model = quality.learn_quality(docs, labels)
    scored = quality.with_quality(docs.select("doc_id", (_fold("doc_id", 3) == 1).alias("held_out"), "text"), model)
    return scored.drop("text").withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's words left after passages of earlier documents are removed."""
    left = repeated_passages.without_repeats(read_table(spark, tables_dir, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document has e-mail, IP, card and phone numbers or other private strings."""
    found = personal_data.find_personal_data(read_table(spark, tables_dir, "documents"))
    return found.withColumn("base", F.sha2("base", 256)).withColumnRenamed("base", "base_sha256")


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each vector's near duplicates by cosine, counted and grouped."""
    return near_vectors.near_duplicate_vectors(read_table(spark, tables_dir, "embeddings"))


def documents_without_fuzzy_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which lines of each document are near-copies of an earlier line."""
    return fuzzy_lines.removed_lines(read_table(spark, tables_dir, "documents"))


def benchmark_like_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much each document resembles the benchmark texts, and the quarter drawn by that."""
    return resampling.resample(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document has assigned passwords, access keys, long hexadecimal strings or the like."""
    found = secret_scan.find_secrets(read_table(spark, tables_dir, "documents"))
    return found.withColumn("base", F.sha2("base", 256)).withColumnRenamed("base", "base_sha256")
