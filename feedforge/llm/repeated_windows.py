"""Removal of passages that occur more than once in a corpus, found by window hashes."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedforge.llm import shared_counts
from feedforge.llm.words import hash_windows, hash_words, slices, split_words

#: Words of a passage that must repeat before any of it goes.
WINDOW = 35


def removed_words(row: np.ndarray, starts: np.ndarray, window: int) -> np.ndarray:
    """Which words lie in one of the windows that begin at ``starts``."""
    steps = np.zeros(len(row) + 1, np.int64)
    steps[starts] += 1
    steps[starts + window] -= 1
    return np.cumsum(steps[:-1]) > 0


def joined_words(words, kept: np.ndarray) -> pa.Array:
    """Each text's kept words, joined by one space."""
    follows = np.zeros(len(kept), bool)
    at = np.flatnonzero(kept)
    follows[at[:-1]] = words.row[at[1:]] == words.row[at[:-1]]
    steps = np.zeros(len(words.data) + 2, np.int64)
    np.add.at(steps, words.start[kept], 1)
    np.add.at(steps, (words.end + follows)[kept], -1)
    mask = np.cumsum(steps[:len(words.data)]) > 0
    data = words.data.copy()
    data[words.end[follows]] = 0x20
    ends = np.concatenate([[0], np.cumsum(mask)])[words.offsets]
    return pa.LargeStringArray.from_buffers(len(ends) - 1, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(data[mask]))


def spans(row: np.ndarray, removed: np.ndarray, first: np.ndarray) -> list[list[dict]]:
    """Maximal runs of removed words per text, as word numbers ``start`` to ``end`` (exclusive)."""
    out: list[list[dict]] = [[] for _ in first[1:]]
    begins = removed & np.concatenate([[True], ~removed[:-1] | (row[1:] != row[:-1])]) if len(row) else removed
    ends = removed & np.concatenate([~removed[1:] | (row[1:] != row[:-1]), [True]]) if len(row) else removed
    for a, b in zip(np.flatnonzero(begins).tolist(), np.flatnonzero(ends).tolist()):
        r = row[a]
        out[r].append({"start": a - int(first[r]), "end": b + 1 - int(first[r])})
    return out


def remove_repeated_windows(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                            window: int = WINDOW) -> DataFrame:
    """Drop every word covered by ``window`` consecutive words that start anywhere else too.

    Every window of every text is hashed and counted.  Windows are judged on the input, so all copies of a passage
    go, including copies within one text.  One row per input row: ``id``, ``n_words``, ``removed`` (merged intervals of
    word numbers), ``n_removed`` and ``kept``, the other words joined by one space.  A null or empty text has no
    words and gives an empty ``kept``; rows that repeat an id count as texts of their own.  Other columns are
    ignored.
    """
    def windows(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        found = []
        for batch in slices(rows.to_batches(), "text"):
            words = split_words(batch["text"])
            found.append(hash_windows(words, hash_words(words), window)[0])
        return np.unique(np.concatenate([np.empty(0, np.uint64), *found]), return_counts=True)

    def remove(rows: pa.Table, answers: pa.Table) -> pa.Table:
        keys, counts = windows(rows)
        repeated = keys[shared_counts.known_totals(keys, counts, answers) > 1]
        out = []
        for batch in slices(rows.to_batches(), "text"):
            words = split_words(batch["text"])
            hashes, at = hash_windows(words, hash_words(words), window)
            if len(repeated):
                near = np.minimum(np.searchsorted(repeated, hashes), len(repeated) - 1)
                at = at[repeated[near] == hashes]
            gone = removed_words(words.row, at if len(repeated) else at[:0], window)
            first = words.first()
            out.append(pa.record_batch({
                "id": batch["id"], "n_words": pa.array(np.diff(first), pa.int64()),
                "removed": pa.array(spans(words.row, gone, first),
                                    pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                "kept": joined_words(words, ~gone).cast(pa.string())}))
        return pa.Table.from_batches(out)

    blocks = shared_counts.in_blocks(docs, doc_id, text)
    answers = shared_counts.count_keys(blocks, windows)
    schema = f"id {docs.schema[doc_id].dataType.simpleString()}, n_words bigint, " \
             "removed array<struct<start: bigint, end: bigint>>, kept string"
    cleaned = blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(remove, schema)
    total = F.aggregate("removed", F.lit(0).cast("bigint"), lambda n, s: n + s["end"] - s["start"])
    return cleaned.withColumn("n_removed", total)


def corpus_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its repeated 35-word passages removed, as counts and a digest of what stays."""
    docs = spark.read.parquet(os.path.join(tables_dir, "documents.parquet"))
    return remove_repeated_windows(docs).select(F.col("id").alias("doc_id"), "n_words", "n_removed",
                                                F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
