"""Log-probabilities of texts under a word model learnt from the corpus itself."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedforge.llm import shared_counts
from feedforge.llm.words import hash_runs, hash_words, slices, split_words

#: The token after each text's last word; also the state in which every text begins.
END = np.uint64(0x5851F42D4C957F2C)
#: Occurrences that the word's overall frequency counts for after any word.
PRIOR = 20.0


def token_keys(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys of each token and of each pair of token and predecessor, and the row number of each token.

    Even keys are single words, odd ones pairs.
    """
    tokens, row, done = [np.array([END])], [], 0
    for batch in slices(rows.to_batches(), "text"):
        words = split_words(batch["text"], lower=True)
        ends = words.first()[1:]
        tokens.append(np.insert(hash_words(words), ends, END))
        row.append(np.insert(words.row, ends, np.arange(len(ends))) + done)
        done += len(ends)
    sequence = np.concatenate(tokens)
    return sequence[1:] & ~np.uint64(1), hash_runs(sequence, 2) | np.uint64(1), np.concatenate(row)


class BackoffAutomaton:
    """A state for every word seen in training, an arc for every pair, and a failure arc from each state to the root.

    An arc from ``h`` by ``w`` weighs log10((c(hw) + prior * p(w)) / (c(h) + prior)).  Where there is none, the failure
    arc, log10(prior / (c(h) + prior)), leads to the root, which has an arc for every word: p(w) is the add-one
    estimate, and a word never seen in training counts as one more word.  Reading ``w`` always ends in the
    state of ``w``, so that all steps of a text can be looked up at once.
    """

    def __init__(self, keys: np.ndarray, totals: np.ndarray, tokens: int, types: int, prior: float):
        self.keys, self.totals, self.tokens, self.types, self.prior = keys, totals, tokens, types, prior

    def count(self, keys: np.ndarray) -> np.ndarray:
        return self.totals[np.searchsorted(self.keys, keys)]

    def steps(self, words: np.ndarray, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each token in order: its count, its weight at the root, and its weight from the state before it."""
        seen = self.count(words)
        root = (seen + 1.0) / (self.tokens + self.types + 1.0)
        before = np.concatenate([self.count(np.array([END & ~np.uint64(1)])), seen[:-1]])
        failure = self.prior / (before + self.prior)
        arcs = self.count(pairs)
        weights = np.where(arcs > 0, (arcs + self.prior * root) / (before + self.prior), failure * root)
        return seen, np.log10(root), np.log10(weights)


def score_texts(docs: DataFrame, training: Column, doc_id: str = "doc_id", text: str = "text",
                prior: float = PRIOR) -> DataFrame:
    """Score every text by a backoff automaton learnt from the rows where ``training`` holds.

    Words are lower-cased (A-Z only) and each text closes with an end token.  One row per input row: ``id``, ``held_out``
    (not trained on), ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score`` (log10
    probability by word frequency alone) and ``score`` (by the automaton).  Null or empty texts are an end token
    alone; a null ``training`` counts as true.  With no training rows all tokens are equally unlikely.  Other columns
    are ignored.
    """
    def distinct_keys(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        words, pairs, row = token_keys(rows)
        counted = rows["training"].to_numpy()[row].astype(np.int64)
        return shared_counts.merged(np.concatenate([words, pairs]), np.concatenate([counted, counted]))

    def score(rows: pa.Table, answers: pa.Table) -> pa.Table:
        words, pairs, row = token_keys(rows)
        training = rows["training"].to_numpy()
        counted = training[row].astype(np.int64)
        keys, counts = shared_counts.merged(np.concatenate([words, pairs]), np.concatenate([counted, counted]))
        totals = shared_counts.known_totals(keys, counts, answers)
        tokens = sum(x[0] for x in answers["tokens"].to_pylist())
        types = sum(x[0] for x in answers["types"].to_pylist())
        seen, root, weights = BackoffAutomaton(keys, totals, tokens, types, prior).steps(words, pairs)
        n = len(rows)
        return pa.table({"id": rows["id"], "held_out": ~training,
                         "n_tokens": np.bincount(row, minlength=n), "n_known": np.bincount(row[seen > 0], minlength=n),
                         "train_tokens": np.full(n, tokens), "base_score": np.bincount(row, root, n),
                         "score": np.bincount(row, weights, n)})

    blocks = shared_counts.in_blocks(docs, doc_id, text, training=F.coalesce(training, F.lit(True)))
    answers = shared_counts.count_keys(blocks, distinct_keys, kinds=2)
    schema = f"id {docs.schema[doc_id].dataType.simpleString()}, held_out boolean, n_tokens bigint, n_known bigint, " \
             "train_tokens bigint, base_score double, score double"
    return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(score, schema)


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score all documents; one in seven, by the checksum of its id, is held out of training."""
    docs = spark.read.parquet(os.path.join(tables_dir, "documents.parquet"))
    training = F.crc32(docs["doc_id"].cast("string").cast("binary")) % 7 != 2
    return score_texts(docs, training).withColumnRenamed("id", "doc_id")
