"""Quality of texts, learnt from trusted good texts and unlabelled ones alone.

Unlabelled text is a mixture of good and bad.  Its share of good texts, the class prior, is estimated first.  With it, the
risk of calling bad texts good follows from the unlabelled texts minus the good ones among them, so that no bad text needs a
label.  That difference can never be negative in truth; where it gets so in training, the step is turned round.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedforge.llm.saved import saved
from feedforge.llm.words import LINE_CODES, hash_lines, hash_spans, hash_windows, hash_words, slices, split_words

#: Good texts, and as many unlabelled ones, to learn from at most; chosen by a hash of their id.
TRAINING_TEXTS = 20_000
#: Word shapes are dealt to so many features.
SHAPES = 256
MEASURES = 7
#: Passes over the training texts, texts per step, length of a step and weight of the penalty on large coefficients.
PASSES, STEP_TEXTS, STEP, RIDGE = 40, 1024, 0.02, 1e-3
#: Kinds of bytes: letters (also beyond ASCII), capitals and digits are alike; every other byte is a kind of its own.
KIND = np.arange(256, dtype=np.uint8)
KIND[[*range(ord("a"), ord("z") + 1), *range(128, 256)]] = ord("a")
KIND[ord("A"):ord("Z") + 1] = ord("A")
KIND[ord("0"):ord("9") + 1] = ord("0")


class Model(NamedTuple):
    center: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, features: np.ndarray) -> np.ndarray:
        return sigmoid((features - self.center) / self.scale @ self.weights + self.bias)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def features(texts: pa.Array) -> np.ndarray:
    """How often each word shape occurs in each text, and measures of length, letters and repetition.

    A shape is a word's kinds of characters with repeats left out: ``Don't!`` gives ``Aa'a!``.
    """
    words = split_words(texts)
    n = len(texts)
    kinds = KIND[words.data]
    first = np.zeros(len(kinds) + 1, bool)
    first[words.start] = True
    changes = first[:-1].copy()
    changes[1:] |= kinds[1:] != kinds[:-1]
    inside = np.zeros(len(kinds) + 1, np.int8)
    inside[words.start] += 1
    inside[words.end] -= 1
    kept = changes & (np.cumsum(inside[:-1]) > 0)
    shape = hash_spans(kinds[kept], np.concatenate([[0], np.cumsum(kept)])[words.start], LINE_CODES) % np.uint64(SHAPES)
    counts = np.bincount(words.row * SHAPES + shape.astype(np.int64), minlength=n * SHAPES).reshape(n, SHAPES)
    total = np.bincount(words.row, minlength=n)

    def share(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
        return part / np.maximum(whole, 1)

    def repeated(keys: np.ndarray, row: np.ndarray) -> np.ndarray:
        order = np.lexsort((keys, row))
        again = (keys[order[1:]] == keys[order[:-1]]) & (row[order[1:]] == row[order[:-1]])
        return share(np.bincount(row[order[1:]][again], minlength=n), np.bincount(row, minlength=n))

    hashes = hash_words(words)
    windows, at = hash_windows(words, hashes, 3)
    line_row, lines = hash_lines(words)
    same = (hashes[1:] == hashes[:-1]) & (words.row[1:] == words.row[:-1])
    size = np.bincount(words.row, words.end - words.start, n)
    capitals = np.diff(np.concatenate([[0], np.cumsum(kinds == ord("A"))])[words.offsets])
    letters = np.diff(np.concatenate([[0], np.cumsum((kinds == ord("a")) | (kinds == ord("A")))])[words.offsets])
    measures = [np.log1p(total), share(size, total), share(letters, size), share(capitals, letters),
                share(np.bincount(words.row[1:][same], minlength=n), total), repeated(windows, words.row[at]), repeated(lines, line_row)]
    return np.column_stack([np.log1p(20 * share(counts, total[:, None])), *measures]).astype(np.float32)


def minimise(good: np.ndarray, mixed: np.ndarray, prior: float | None) -> tuple[np.ndarray, float]:
    """Weights and bias of the logistic model with the least risk; without ``prior``, unlabelled texts count as bad."""
    rng = np.random.default_rng(0)
    w = np.zeros(good.shape[1] + 1)
    mean, spread = np.zeros_like(w), np.zeros_like(w)
    p, u = (np.column_stack([x, np.ones(len(x))]) for x in (good, mixed))
    steps = PASSES * max(1, len(u) // STEP_TEXTS)
    for step in range(1, steps + 1):
        a, b = p[rng.integers(0, len(p), STEP_TEXTS)], u[rng.integers(0, len(u), STEP_TEXTS)]
        of_good, of_mixed = a @ w, b @ w
        called_good = b.T @ sigmoid(of_mixed) / len(b)  # slope of the risk that unlabelled texts are called good
        if prior is None:
            slope = called_good - a.T @ sigmoid(-of_good) / len(a)
        else:
            among_good = prior * a.T @ sigmoid(of_good) / len(a)
            negative = np.logaddexp(0, of_mixed).mean() - prior * np.logaddexp(0, of_good).mean()
            slope = called_good - among_good - prior * a.T @ sigmoid(-of_good) / len(a) if negative >= 0 else among_good - called_good
        slope[:-1] += RIDGE * w[:-1]
        mean = 0.9 * mean + 0.1 * slope
        spread = 0.999 * spread + 0.001 * slope ** 2
        pace = STEP * min(1.0, 2 * (1 - step / (steps + 1)))
        w = w - pace * mean / (1 - 0.9 ** step) / (np.sqrt(spread / (1 - 0.999 ** step)) + 1e-8)
    return w[:-1], float(w[-1])


def estimated_prior(good: np.ndarray, mixed: np.ndarray) -> float:
    """Share of good texts among the unlabelled ones.

    A model that tells both apart ranks one half of the texts after learning from the other.  Above any score lies at least
    the good texts' share of unlabelled ones; the smallest ratio of both shares, with room for chance, is the estimate.
    """
    w, b = minimise(good[::2], mixed[::2], None)
    p, u = np.sort(good[1::2] @ w + b), np.sort(mixed[1::2] @ w + b)
    if not len(p) or not len(u):
        return 0.5
    above = lambda scores: 1 - np.searchsorted(scores, p) / len(scores)
    room = np.sqrt(np.log(20) / 2) * (1 / np.sqrt(len(p)) + 1 / np.sqrt(len(u)))
    ratio = (above(u) + room) / above(p)
    best = int(np.argmin(ratio))
    return float(np.clip(above(u)[best] / above(p)[best], 0.01, 0.99))


def train(good: np.ndarray, mixed: np.ndarray) -> Model:
    """Learn from the features of good and of unlabelled texts; without either, every score is one half."""
    width = good.shape[1]
    if not len(good) or not len(mixed):
        return Model(np.zeros(width), np.ones(width), np.zeros(width), 0.0)
    center, scale = mixed.mean(axis=0), mixed.std(axis=0) + 0.05
    good, mixed = (good - center) / scale, (mixed - center) / scale
    return Model(center, scale, *minimise(good, mixed, estimated_prior(good, mixed)))


def features_of(rows: DataFrame) -> np.ndarray:
    """Features of a bounded number of rows, on the driver, in order of their ids: the same rows give the same model."""
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            yield pa.record_batch({"id": batch["id"], "features": pa.array(list(features(batch["text"])), pa.list_(pa.float32()))})

    found = rows.select("id", "text").mapInArrow(of, "id bigint, features array<float>").toArrow().combine_chunks()
    values = found["features"].combine_chunks().flatten().to_numpy().reshape(len(found), SHAPES + MEASURES)
    return values[np.argsort(found["id"].to_numpy(), kind="stable")]


def quality_scores(docs: DataFrame, labels: DataFrame, training: Column, doc_id: str = "doc_id", text: str = "text",
                   quality: str = "quality") -> DataFrame:
    """Score every text's quality, from 0 to 1.  One row per input row: ``id`` and ``score``.

    Good texts are those labelled 1 where ``training``, a condition on ``labels``, holds; other labels teach nothing.
    Unlabelled texts are drawn from all of ``docs``.  Of both, at most `TRAINING_TEXTS` are used.  Null and empty texts get
    the score of a text without words; without good texts every score is one half.  Rows that repeat an id are scored each
    for itself; other columns are ignored; an empty table gives an empty result.  Ids must be whole numbers.
    """
    rows = docs.select(docs[doc_id].cast("bigint").alias("id"), docs[text].cast("string").alias("text"))

    def some(ids: DataFrame) -> DataFrame:
        return ids.where("id is not null").distinct().orderBy(F.xxhash64("id"), "id").limit(TRAINING_TEXTS)

    good = some(labels.where(training).where(labels[quality] == 1).select(labels[doc_id].cast("bigint").alias("id")))
    chosen = some(rows.select("id")).withColumn("good", F.lit(False)).union(good.withColumn("good", F.lit(True)))
    learnt = saved(rows.join(F.broadcast(chosen), "id"), "labelled")  # at most 2 * TRAINING_TEXTS ids are broadcast
    model = train(features_of(learnt.where("good")), features_of(learnt.where("not good")))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            yield pa.record_batch({"id": batch["id"], "score": pa.array(model.scores(features(batch["text"])), pa.float64())})

    return rows.mapInArrow(score, "id bigint, score double")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score all documents; one labelled document in four, by the checksum of its id, is held out of training."""
    docs, labels = (spark.read.parquet(os.path.join(tables_dir, f"{t}.parquet")) for t in ("documents", "labels"))
    held_out = lambda doc_id: F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2
    scores = quality_scores(docs, labels, ~held_out(labels["doc_id"]))
    return scores.select(F.col("id").alias("doc_id"), held_out(F.col("id")).alias("held_out"), "score",
                         (F.col("score") >= 0.7).cast("int").alias("predicted"))
