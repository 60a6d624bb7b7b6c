"""Accuracy on texts held out of training, and the estimate of the share of good texts."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from feedforge.llm import quality_classifier as quality


@pytest.fixture(scope="module")
def labelled():
    """Made-up prose, and junk of shouting, symbols or menus; one text in four is junk."""
    rng = random.Random(4)
    word = lambda: "".join(rng.choice("aeionrstlm") for _ in range(rng.randint(2, 8)))
    sentence = lambda: " ".join([word().title(), *(word() for _ in range(rng.randint(4, 12)))]) + "."
    spoil = [str.upper, lambda t: t.replace(" ", "*** "), lambda t: t.replace(" ", " | "), lambda t: (t.split()[0] + " ") * 30]
    rows = []
    for i in range(2000):
        text = " ".join(sentence() for _ in range(rng.randint(3, 12)))
        good = rng.random() < 0.75
        rows.append((i, text if good else rng.choice(spoil)(text), int(good)))
    return rows


def test_held_out_texts(spark, labelled):
    docs = spark.createDataFrame([(i, t, "x") for i, t, _ in labelled] + [(None, None, "x"), (5, "", "x")], "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, q) for i, _, q in labelled] + [(None, 1), (7, None)], "doc_id long, quality int")
    out = quality.quality_scores(docs, labels, F.col("doc_id") % 4 != 2).collect()
    assert len(out) == len(labelled) + 2 and all(0 <= r.score <= 1 for r in out)
    truth = {i: q for i, _, q in labelled if i % 4 == 2}
    right = [(r.score >= 0.7) == truth[r.id] for r in out if r.id in truth]
    assert len(right) == 500 and np.mean(right) > 0.95


def test_bad_labels_teach_nothing(spark, labelled):
    docs = spark.createDataFrame([(i, t) for i, t, _ in labelled[:300]], "doc_id long, text string")
    labels = spark.createDataFrame([(i, q) for i, _, q in labelled[:300]], "doc_id long, quality int")
    every = F.col("doc_id").isNotNull()
    with_bad, without = (dict(map(tuple, quality.quality_scores(docs, part, every).collect())) for part in (labels, labels.where("quality = 1")))
    assert with_bad == pytest.approx(without)
    assert {r.score for r in quality.quality_scores(docs, labels.where("quality = 0"), every).collect()} == {0.5}
    assert quality.quality_scores(docs.limit(0), labels, every).collect() == []


def test_prior(labelled):
    found = quality.features(pa.array([t for _, t, _ in labelled]))
    scaled = (found - found.mean(axis=0)) / (found.std(axis=0) + 0.05)
    good = np.array([q == 1 for _, _, q in labelled])
    assert quality.estimated_prior(scaled[good], scaled) == pytest.approx(good.mean(), abs=0.08)


def test_shapes_tell_writing_apart():
    one, other, same = quality.features(pa.array(["Don't go", "DON'T GO", "Won't be"]))[:, :quality.SHAPES]
    assert (one == same).all() and (one != other).any()
