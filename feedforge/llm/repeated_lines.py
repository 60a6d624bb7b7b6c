"""Removal of lines, such as menus and notices, that many documents share.  DataFrame functions only."""

from __future__ import annotations

import os
import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Shortest line, in characters after stripping, that counts as shared content.
MIN_CHARS = 40
#: Documents that must hold a line before it is dropped.
MIN_DOCS = 5
BLANKS = " \t\n\x0b\x0c\r"


def line_key(line: Column) -> Column:
    """The line without blanks at either end, A-Z in lower case; other letters keep their case."""
    bare = F.btrim(line, F.lit(BLANKS))
    is_ascii = F.octet_length(bare) == F.char_length(bare)
    return F.when(is_ascii, F.lower(bare)).otherwise(
        F.translate(bare, string.ascii_uppercase, string.ascii_lowercase))


def drop_shared_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", min_chars: int = MIN_CHARS,
                      min_docs: int = MIN_DOCS, counts: str = "line_counts") -> DataFrame:
    """Drop lines found in at least ``min_docs`` documents, except in the largest id that holds them.

    Lines are compared by `line_key`; keys under ``min_chars`` characters always stay.  All columns of ``docs`` come
    back with ``text`` rewritten, plus a struct of ``total`` and ``dropped`` lines, named ``counts``.  A null text is one
    empty line and becomes an empty text.  Rows that repeat an id are one document for the count, and each loses
    its own shared lines; rows with a null id belong to no document, so that their lines neither count nor go.
    """
    lines = F.split(F.coalesce(docs[text], F.lit("")), "\n", -1)
    keyed = F.filter(F.transform(lines, lambda line, i: F.struct(i.alias("at"), line_key(line).alias("key"))),
                     lambda x: F.char_length(x["key"]) >= min_chars)
    # two independent 64-bit hashes stand for the key from here on
    hashed = F.transform(keyed, lambda x: F.struct(F.xxhash64(x["key"]).alias("h"),
                                                   F.xxhash64(F.lit(1), x["key"]).alias("g"), x["at"].alias("at")))
    same = F.xxhash64(F.coalesce(docs[text], F.lit(""))).alias("same")  # tells rows of one id apart
    found = docs.where(docs[doc_id].isNotNull()).select(docs[doc_id].alias("id"), same, F.inline(hashed))
    shared = (found.groupBy("h", "g", "id").agg(F.lit(1).alias("one"))
              .groupBy("h", "g").agg(F.count("*").alias("n_docs"), F.max("id").alias("keeper"))
              .where(F.col("n_docs") >= min_docs).select("h", "g", "keeper"))
    dropped = (found.join(shared, ["h", "g"]).where(F.col("id") != F.col("keeper"))
               .groupBy("id", "same").agg(F.collect_set("at").alias("dropped")))
    rows = docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("doc"), docs[doc_id].alias("id"), same)
    joined = rows.join(dropped, ["id", "same"], "left").select("doc", F.coalesce("dropped", F.array().cast("array<int>")).alias("dropped"))
    body = F.split(F.coalesce(F.col("doc")[text], F.lit("")), "\n", -1)
    stay = F.array_except(F.sequence(F.lit(0), F.size(body) - 1), F.col("dropped"))
    kept = F.when(F.size("dropped") == 0, F.coalesce(F.col("doc")[text], F.lit(""))).otherwise(
        F.array_join(F.transform(stay, lambda i: F.get(body, i)), "\n"))
    measured = F.struct(F.size(body).cast("bigint").alias("total"), F.size("dropped").cast("bigint").alias("dropped"))
    columns = [kept.alias(c) if c == text else F.col("doc")[c].alias(c) for c in docs.columns if c != counts]
    return joined.select(*columns, measured.alias(counts))


def documents_without_shared_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines it shares with many others, as counts and a digest of what stays."""
    docs = spark.read.parquet(os.path.join(tables_dir, "documents.parquet")).select("doc_id", "text")
    return drop_shared_lines(docs).select(
        "doc_id", F.col("line_counts.total").alias("n_lines"), F.col("line_counts.dropped").alias("n_dropped"),
        F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
