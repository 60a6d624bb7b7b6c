"""Toxicity of texts, by a support vector machine on a subsequence kernel that forgives inserted letters."""

from __future__ import annotations

import os
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedforge.llm.saved import saved
from feedforge.llm.string_kernel import letters, similarities
from feedforge.llm.words import hash_words, slices, split_words

#: Labelled texts to learn from, at most; chosen by a hash of their id.
TRAINING_TEXTS = 20_000
#: Words that every other word is compared with, and the candidates that they are chosen from.
LANDMARKS, CANDIDATES = 40, 300
#: Logarithm of how much likelier a candidate must be in toxic texts than in others.
MIN_RATIO = 1.5
#: Kernel values below this say nothing about a word.
NOISE = 0.35
PUNCTUATION = "".join(chr(i) for i in range(33, 127) if not chr(i).isalnum())


class Model(NamedTuple):
    """Landmark words, the Nyström map from kernel values to features, and a linear separator with its calibration."""

    landmarks: list[str]
    nystrom: np.ndarray
    weights: np.ndarray
    bias: float
    slope: float
    shift: float

    def features(self, nearness: np.ndarray) -> np.ndarray:
        half = len(self.landmarks)
        return np.hstack([nearness[:, :half] @ self.nystrom, nearness[:, half:] @ self.nystrom])

    def scores(self, nearness: np.ndarray) -> np.ndarray:
        margins = self.features(nearness) @ self.weights + self.bias
        return 1 / (1 + np.exp(-np.clip(self.slope * margins + self.shift, -30, 30)))


def found(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Whether each value is in ``known``, which is sorted."""
    return np.searchsorted(known, values, "right") > np.searchsorted(known, values)


class WordMemory:
    """Which of a task's distinct words come near a landmark; each is compared once."""

    def __init__(self, landmarks: list[str]):
        self.marks = letters(landmarks)[0]
        self.seen = np.empty(0, np.uint64)
        self.near = np.empty(0, np.uint64)
        self.values = np.empty((0, len(landmarks)), np.float32)

    def learn(self, hashes: np.ndarray, texts: list[str]) -> None:
        bare = [t.strip(PUNCTUATION) for t in texts]
        values = np.zeros((len(texts), len(self.marks)), np.float32)
        by_length = np.argsort([len(t) for t in bare], kind="stable")
        for part in np.split(by_length, range(8_000, len(bare), 8_000)):
            codes, owner = letters([bare[i] for i in part])
            np.maximum.at(values, part[owner], similarities(codes, self.marks))
        values[values < NOISE] = 0
        hit = values.any(axis=1)
        near = np.concatenate([self.near, hashes[hit]])
        order = np.argsort(near)
        self.near, self.values = near[order], np.concatenate([self.values, values[hit]])[order]
        self.seen = np.insert(self.seen, np.searchsorted(self.seen, hashes), hashes)  # stays sorted

    def nearness(self, texts: pa.Array) -> np.ndarray:
        """For each text, the squared kernel value of its words with each landmark: the largest, then the density.

        The density is the logarithm of one plus the sum per hundred words.
        """
        words = split_words(texts, lower=True)
        hashes = hash_words(words)
        new, first = np.unique(hashes, return_index=True)
        unseen = ~found(new, self.seen)
        if unseen.any():
            raw, at = words.data.tobytes(), first[unseen]
            spans = zip(words.start[at].tolist(), words.end[at].tolist())
            self.learn(new[unseen], [raw[a:b].decode("utf-8", "replace").lower() for a, b in spans])
        largest, density = np.zeros((2, len(texts), len(self.marks)), np.float32)
        if len(self.near):
            place = np.minimum(np.searchsorted(self.near, hashes), len(self.near) - 1)
            hit = np.flatnonzero(self.near[place] == hashes)
            squares = self.values[place[hit]] ** 2
            np.maximum.at(largest, words.row[hit], squares)
            np.add.at(density, words.row[hit], squares)
        total = np.maximum(np.bincount(words.row, minlength=len(texts)), 20)
        return np.hstack([largest, np.log1p(100 * density / total[:, None])])


def nearness_of(rows: DataFrame, landmarks: list[str]) -> DataFrame:
    """``id``, ``toxic`` and how near the text comes to each landmark."""
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memory = WordMemory(landmarks)
        for batch in slices(batches, "text"):
            yield pa.record_batch({"id": batch["id"], "toxic": batch["toxic"],
                                   "near": pa.array(list(memory.nearness(batch["text"])), pa.list_(pa.float32()))})

    return rows.select("id", "toxic", "text").mapInArrow(of, "id bigint, toxic int, near array<float>")


def choose_landmarks(training: DataFrame) -> list[str]:
    """Words that mark toxic texts, chosen to differ: each next one is the least like those before.

    Candidates are ranked by how much likelier they are in toxic texts, and weighed by it in the choice.
    """
    words = training.select("id", "toxic", F.explode(F.array_distinct(F.transform(
        F.split(F.lower("text"), r"[\x20\x09-\x0D]+"), lambda w: F.btrim(w, F.lit(PUNCTUATION))))).alias("word"))
    totals = training.agg(F.sum("toxic"), F.sum(1 - F.col("toxic"))).first()
    toxic, clean = (totals[0] or 0) + 1, (totals[1] or 0) + 1
    counted = words.groupBy("word").agg(F.sum("toxic").alias("t"), F.sum(1 - F.col("toxic")).alias("c"))
    ratio = F.log((F.col("t") + 0.5) / toxic / ((F.col("c") + 0.5) / clean))
    ranked = (counted.where("t >= 3 and char_length(word) between 3 and 24").withColumn("weight", F.col("t") * ratio)
              .where(ratio > MIN_RATIO).orderBy(F.desc("weight"), "word").limit(CANDIDATES).select("word", "weight").collect())
    if not ranked:
        return []
    codes = letters([r.word for r in ranked])[0]
    values = similarities(codes, codes, overlap=0)
    weight = np.sqrt([r.weight for r in ranked])
    rest, factors, chosen = np.diag(values).copy(), [], []
    while len(chosen) < min(LANDMARKS, len(ranked)) and (rest * weight).max() > 1e-3:
        best = int(np.argmax(rest * weight))
        column = values[:, best] - sum((f * f[best] for f in factors), np.zeros(len(ranked)))
        factors.append(column / np.sqrt(max(rest[best], 1e-9)))
        rest = np.clip(rest - factors[-1] ** 2, 0, None)
        rest[best] = 0
        chosen.append(ranked[best].word)
    return chosen


def separate(features: np.ndarray, toxic: np.ndarray, penalty: float = 1.0) -> tuple[np.ndarray, float]:
    """A linear support vector machine with squared hinge loss, by Newton steps; both classes weigh the same."""
    sign = np.where(toxic, 1.0, -1.0)
    share = np.where(toxic, 0.5 / max(toxic.sum(), 1), 0.5 / max((~toxic).sum(), 1)) * len(toxic)
    x = np.column_stack([features, np.ones(len(features))])
    w = np.zeros(x.shape[1])
    ridge = np.diag([penalty] * features.shape[1] + [1e-6])
    for _ in range(30):
        inside = sign * (x @ w) < 1
        part = x[inside] * share[inside, None]
        step = np.linalg.solve(part.T @ x[inside] + ridge, part.T @ sign[inside]) - w
        w = w + step
        if np.abs(step).max() < 1e-6:
            break
    return w[:-1], float(w[-1])


def calibrate(margins: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Slope and shift of the logistic curve that turns margins into probabilities."""
    x, y = np.column_stack([margins, np.ones(len(margins))]), toxic.astype(float)
    w = np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2)
        w = w + np.linalg.solve(hessian, x.T @ (y - p) - 1e-3 * w)
    return float(w[0]), float(w[1])


def train(labelled: DataFrame) -> Model:
    """Learn from ``id``, ``text`` and ``toxic`` (0 or 1), at most `TRAINING_TEXTS` rows.

    Without toxic or without clean texts every score is the share of toxic ones.
    """
    landmarks = choose_landmarks(labelled)
    rows = nearness_of(labelled, landmarks).select("toxic", "near").toArrow() if landmarks else None
    toxic = rows["toxic"].to_numpy() == 1 if rows else np.empty(0, bool)
    if not landmarks or toxic.all() or not toxic.any():
        share = labelled.agg(F.avg("toxic")).first()[0] or 0.0
        share = min(max(share, 1e-6), 1 - 1e-6)
        return Model([], np.zeros((0, 0)), np.zeros(0), 0.0, 0.0, float(np.log(share / (1 - share))))
    near = rows["near"].combine_chunks().flatten().to_numpy().reshape(len(toxic), -1).astype(float)
    codes = letters(landmarks)[0]
    values, vectors = np.linalg.eigh(similarities(codes, codes, overlap=0).astype(float))
    nystrom = vectors / np.sqrt(np.maximum(values, 1e-3)) @ vectors.T
    model = Model(landmarks, nystrom, np.zeros(2 * len(landmarks)), 0.0, 1.0, 0.0)
    features = model.features(near)
    weights, bias = separate(features, toxic)
    slope, shift = calibrate(features @ weights + bias, toxic)
    return model._replace(weights=weights, bias=bias, slope=slope, shift=shift)


def toxicity_scores(docs: DataFrame, labels: DataFrame, training: Column, doc_id: str = "doc_id", text: str = "text",
                    toxic: str = "toxic") -> DataFrame:
    """Score every text for toxicity, from 0 to 1.  One row per input row: ``id`` and ``score``.

    Learns from the labelled rows where ``training``, a condition on ``labels``, holds.  Rows without an id or a label
    teach nothing; null and empty texts get the score of a text without suspicious words.  Ids must be whole numbers.
    Other columns are ignored.
    """
    rows = docs.select(docs[doc_id].cast("bigint").alias("id"), docs[text].cast("string").alias("text"))
    chosen = (labels.where(training).where(labels[toxic].isNotNull() & labels[doc_id].isNotNull())
              .select(labels[doc_id].cast("bigint").alias("id"), labels[toxic].cast("int").alias("toxic"))
              .orderBy(F.xxhash64("id"), "toxic").limit(TRAINING_TEXTS))
    model = train(saved(rows.join(F.broadcast(chosen), "id"), "labelled"))  # at most TRAINING_TEXTS rows are broadcast

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memory = WordMemory(model.landmarks)
        for batch in slices(batches, "text"):
            yield pa.record_batch({"id": batch["id"], "score": model.scores(memory.nearness(batch["text"]).astype(float))})

    return rows.mapInArrow(score, "id bigint, score double")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score all documents; one labelled document in three, by the checksum of its id, is held out of training."""
    docs, labels = (spark.read.parquet(os.path.join(tables_dir, f"{t}.parquet")) for t in ("documents", "labels"))
    held_out = lambda doc_id: F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1
    scores = toxicity_scores(docs, labels, ~held_out(labels["doc_id"]))
    return scores.select(F.col("id").alias("doc_id"), held_out(F.col("id")).alias("held_out"), "score",
                         (F.col("score") >= 0.7).cast("int").alias("predicted"))
