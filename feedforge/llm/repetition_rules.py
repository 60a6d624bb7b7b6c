"""Quality rules on text that repeats itself, measured with suffix arrays over words."""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedforge.llm.words import Words, hash_lines, hash_words, slices, split_words

#: Fewer words than this are no text worth keeping.
MIN_WORDS = 50
#: Percentage of words that may lie in repeated runs of three words.
MAX_SHORT_REPEATS = 50
#: A repeat counts as copied text, not as common phrasing, from this many words on.
MIN_REPEAT = 10
#: Percentage of words that copied text may cover.
MAX_COVERED = 30
#: Percentage of words that the longest single repeat may span.
MAX_LONGEST = 20
SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))

METRICS = ("n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
           "n_covered bigint, longest_repeat bigint, base_failed boolean, kept boolean")


def longest_repeats(words: Words, hashes: np.ndarray) -> np.ndarray:
    """For each word, how many words from it on also occur elsewhere in the same text.

    Sorts the suffixes of all texts by doubling: ``rank`` orders them by their first ``2 ** k`` words, and only those
    that still tie are sorted again.  Neighbours in the finished suffix array share the longest common prefixes,
    which the kept ranks of each step give without reading the text again.
    """
    n = len(hashes)
    if not n:
        return np.empty(0, np.int64)
    order = np.lexsort((hashes, words.row))
    new = np.concatenate([[True], (hashes[order[1:]] != hashes[order[:-1]]) | (words.row[order[1:]] != words.row[order[:-1]])])
    starts = np.flatnonzero(new)
    rank = np.empty(n, np.int64)
    rank[order] = np.repeat(starts, np.diff(starts, append=n))
    ranks, width = [rank], 1
    sizes = np.diff(starts, append=n)
    tied = order[np.repeat(sizes > 1, sizes)]
    while len(tied):
        after = tied + width
        following = np.where(after < n, ranks[-1][np.minimum(after, n - 1)] + 1, 0)
        group = ranks[-1][tied]
        again = np.argsort(group * (n + 1) + following)
        tied, group, following = tied[again], group[again], following[again]
        opens = np.concatenate([[True], group[1:] != group[:-1]])
        new = opens | np.concatenate([[True], following[1:] != following[:-1]])
        at = np.arange(len(tied))
        inside = at - np.maximum.accumulate(np.where(opens, at, 0))
        lead = np.maximum.accumulate(np.where(new, at, 0))
        rank = ranks[-1].copy()
        rank[tied] = group + inside[lead]
        ranks.append(rank)
        sizes = np.diff(np.flatnonzero(new), append=len(tied))
        tied = tied[np.repeat(sizes > 1, sizes)]
        width *= 2
    suffixes = np.empty(n, np.int64)
    suffixes[ranks[-1]] = np.arange(n)
    pair = np.flatnonzero(ranks[0][suffixes[1:]] == ranks[0][suffixes[:-1]])
    left, right = suffixes[pair], suffixes[pair + 1]
    common = np.zeros(len(pair), np.int64)
    for k in range(len(ranks) - 1, -1, -1):
        a, b = left + common, right + common
        inside = b < n
        inside &= a < n
        same = inside & (ranks[k][np.minimum(a, n - 1)] == ranks[k][np.minimum(b, n - 1)])
        common += same << k
    longest = np.zeros(n, np.int64)
    np.maximum.at(longest, left, common)
    np.maximum.at(longest, right, common)
    return longest


def covered(longest: np.ndarray, least: int, span: int | None = None) -> np.ndarray:
    """Which words lie in a repeat of at least ``least`` words, or in its first ``span`` ones."""
    at = np.flatnonzero(longest >= least)
    steps = np.zeros(len(longest) + 1, np.int64)
    steps[at] += 1
    np.add.at(steps, at + (longest[at] if span is None else span), -1)
    return np.cumsum(steps[:-1]) > 0


def measure(texts: pa.Array) -> dict[str, np.ndarray]:
    words = split_words(texts)
    n = len(words.offsets) - 1
    per_text = lambda mask: np.diff(np.concatenate([[0], np.cumsum(mask)])[words.offsets])
    steps = np.zeros(len(words.data) + 1, np.int8)
    steps[words.start] += 1
    steps[words.end] -= 1
    in_word = np.cumsum(steps[:-1], dtype=np.int8) > 0
    longest = longest_repeats(words, hash_words(words))
    by_word = lambda mask: np.bincount(words.row[mask], minlength=n)
    line_row, line = hash_lines(words)
    order = np.lexsort((np.arange(len(line)), line, line_row))
    again = (line[order[1:]] == line[order[:-1]]) & (line_row[order[1:]] == line_row[order[:-1]])
    out = {"n_words": np.bincount(words.row, minlength=n), "word_chars": per_text(in_word & (words.data & 0xC0 != 0x80)),
           "n_symbols": per_text(SYMBOLS[words.data]), "n_dup_lines": np.bincount(line_row[order[1:]][again], minlength=n),
           "n_repeat_words": by_word(covered(longest, 3, 3)), "n_covered": by_word(covered(longest, MIN_REPEAT))}
    top = np.zeros(n, np.int64)
    np.maximum.at(top, words.row, longest)
    total = out["n_words"]
    failed = (total < MIN_WORDS) | (100 * out["n_repeat_words"] > MAX_SHORT_REPEATS * total)
    copied = (100 * out["n_covered"] > MAX_COVERED * total) | ((top >= MIN_REPEAT) & (100 * top > MAX_LONGEST * total))
    return out | {"longest_repeat": top, "base_failed": failed, "kept": ~failed & ~copied}


def repetition_report(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Measure each text's repetition and judge it.  One row per input row: ``id`` and the `METRICS`.

    ``n_covered`` counts words in repeats of `MIN_REPEAT` words or more within the text, ``longest_repeat`` the words of
    the longest repeat.  ``base_failed`` marks texts of few words or with many short repeats; ``kept`` is false
    for these and where copied text covers too much.  A null or empty text has no words and fails.
    """
    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            yield pa.record_batch({"id": batch["id"], **{k: pa.array(v) for k, v in measure(batch["text"]).items()}})

    rows = docs.select(docs[doc_id].alias("id"), docs[text].cast("string").alias("text"))
    return rows.mapInArrow(report, f"id {docs.schema[doc_id].dataType.simpleString()}, {METRICS}")


def drop_repetitive(docs: DataFrame, text: str = "text") -> DataFrame:
    """The rows of ``docs``, all columns unchanged, whose text passes the rules of `repetition_report`."""
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text):
            yield batch.filter(pa.array(measure(batch[text])["kept"]))

    return docs.mapInArrow(keep, docs.schema)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repetition measures and verdict of every document."""
    docs = spark.read.parquet(os.path.join(tables_dir, "documents.parquet"))
    return repetition_report(docs).withColumnRenamed("id", "doc_id")
