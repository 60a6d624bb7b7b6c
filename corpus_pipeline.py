"""From raw documents to token ids: quality rules, line dedup, near-duplicates, benchmark leaks, encoding.

Every stage is a function of ``(spark, docs, tables_dir)``; its result is written as Parquet and read again as the
next one's ``docs``.  All stages but the last return the columns of the documents table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedforge.llm import benchmark_leaks, byte_pairs, near_duplicates, repeated_lines, repetition_rules
from feedforge.llm.saved import saved


def keep_good_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that are too short or repeat themselves."""
    return repetition_rules.drop_repetitive(docs)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop lines that many documents share, except in one of them."""
    cleaned = repeated_lines.drop_shared_lines(docs, counts="".join(docs.columns))  # a name that no column has
    return cleaned.withColumn("n_chars", F.char_length("text").cast("bigint")).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark."""
    benchmark = spark.read.parquet(os.path.join(tables_dir, "benchmark.parquet"))
    return benchmark_leaks.drop_leaks(docs, benchmark)


def encode_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of each document, with the text that they decode to.

    The ids are saved in between: a task that encodes and decodes at once needs two Python workers, and executors keep
    these and their memory for all later steps.
    """
    ranks = byte_pairs.read_ranks()
    encoded = saved(byte_pairs.encode(docs, ranks), "ids").select(F.col("id").alias("doc_id"), "ids", F.col("ids").alias("again"))
    return byte_pairs.decode(encoded, ranks, "again").select("doc_id", "ids", F.col("decoded").cast("string").alias("text"))


STAGES = [
    ("quality rules", keep_good_texts),
    ("line dedup", drop_shared_lines),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("byte-level BPE", encode_texts),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = spark.read.parquet(os.path.join(tables_dir, "documents.parquet"))
    for _, stage in STAGES:
        docs = saved(stage(spark, docs, tables_dir), "corpus")
    return docs
