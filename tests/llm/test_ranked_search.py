"""Ranked search against scoring every text for every query."""

import collections
import math
import random
import re

import pytest

from feedforge.llm import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return collections.Counter(TERM.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")))


def scored(documents, queries, best=10):
    held = [(i, terms(t)) for i, t in documents]
    sizes = [sum(c.values()) for _, c in held]
    count, total = sum(n > 0 for n in sizes), sum(sizes)
    holders = collections.Counter(t for _, c in held for t in c)
    out = []
    for query, text in set(queries):
        scores = {}
        for (i, found), n in zip(held, sizes):
            damping = n and 25 + 75 * n * count // total
            score = sum(times * math.floor(1000 * math.log((2 * count + 2) / (2 * holders[t] + 1)))
                        * (10 ** 9 * found[t] // (1000 * found[t] + 8 * damping)) for t, times in terms(text).items() if found[t])
            if score and i is not None:
                scores[i] = max(score, scores.get(i, 0))
        ranking = sorted(scores.items(), key=lambda s: (-s[1], s[0]))[:best]
        out += [(query, rank, i, score) for rank, (i, score) in enumerate(ranking, 1)]
    return sorted(out, key=repr)


@pytest.fixture(scope="module")
def corpus():
    """Texts made up for the test, with many copies, long ones, repeated and missing ids."""
    rng = random.Random(9)
    vocabulary = [f"{a}{b}" for a in "bcdfglmnprst" for b in ("a", "e", "io", "É", "7")]
    prose = lambda n: " ".join(rng.choice(vocabulary[:rng.choice([9, 60])]) for _ in range(n))
    texts = [prose(rng.choice([1, 5, 40, 300])) for _ in range(150)] + ["Best, answer: ba! ba"] * 60 + [None, "", "-- !"]
    texts += ["best answer " + prose(2) for _ in range(40)] + [prose(20_000)]
    ids = list(range(len(texts)))
    rng.shuffle(ids)
    rows = list(zip(ids, texts))
    return [*rows, (rows[3][0], "best of best"), (None, "best best answer")]


@pytest.mark.parametrize("queries_at_once, slice_bytes", [(256, 4 << 20), (3, 2000)])
def test_best_documents(spark, corpus, monkeypatch, queries_at_once, slice_bytes):
    monkeypatch.setattr(ranked_search, "QUERIES", queries_at_once)
    monkeypatch.setattr(ranked_search, "signature_index", with_slices(ranked_search.signature_index, slice_bytes))
    queries = [("a", "best answer"), ("b", "ba BA bÉ unheard"), ("c", "?"), ("d", None), ("e", "ba ca ta"), ("e", "s7"), ("a", "best answer"),
               ("f", " ".join(t or "" for _, t in corpus[:20])), (None, "tio")]
    docs = spark.createDataFrame([(i, t, i) for i, t in corpus], "doc_id long, text string, id long").repartition(4)
    asked = spark.createDataFrame(queries, "item_id string, text string")
    out = ranked_search.best_documents(docs, asked).collect()
    assert sorted(map(tuple, out), key=repr) == scored(corpus, [q for q in queries if q[1] is not None])


def with_slices(build, size):
    """The index built in slices of ``size`` bytes; the value travels to the workers with the function."""
    return lambda docs: build(docs, size)


def test_no_documents_or_queries(spark, docs):
    queries = spark.createDataFrame([(1, "one")], "item_id int, text string")
    assert ranked_search.best_documents(docs.limit(0), queries).collect() == []
    empty = ranked_search.best_documents(docs, queries.limit(0))
    assert empty.collect() == [] and empty.columns == ["query_id", "rank", "id", "score"]
