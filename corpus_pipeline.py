"""Prepare stored documents for training: filter, deduplicate, decontaminate, mix, tokenize.

Every stage takes the session, the documents that the stage before kept, and the
folder of the stored tables.  All but the last return documents with their
columns unchanged.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from starhouse.llm import decontamination, mixing, quality, simhash, token_files
from starhouse.llm.jobs import END_ID
from starhouse.sources.scratch import materialize
from starhouse.sources.tables import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that the quality model rejects."""
    return quality.good_documents(docs, read_table(spark, tables_dir, "labels"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return simhash.one_of_each_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that contain a benchmark item."""
    return decontamination.without_benchmark(docs, read_table(spark, tables_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or drop documents until the sources have their target weights."""
    return mixing.mixed_documents(docs)


def write_token_ids(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Write the mix as packed token ids and list what the files hold of each document."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return token_files.read_documents(token_files.write_tokens(docs, tokenizer, END_ID))


STAGES = [
    ("quality", keep_good_quality),
    ("near_copies", drop_near_copies),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("mix", mix_sources),
    ("token_ids", write_token_ids),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the stored documents; each stage reads what the one before has written."""
    docs = read_table(spark, tables_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir))
    return docs
