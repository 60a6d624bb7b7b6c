"""Lyndon words and runs against plain searches, and the collapsed texts."""

import random

from feedforge.llm.periodic_runs import collapse_runs, lyndon_lengths, periodic_runs, run_digests


def plain_runs(words, min_words, min_periods):
    found, n = set(), len(words)
    for period in range(1, n // min_periods + 1):
        at = 0
        while at + period < n:
            to = at
            while to + period < n and words[to] == words[to + period]:
                to += 1
            length = to - at + period
            smaller = any(all(words[at + k] == words[at + k + q] for k in range(length - q)) for q in range(1, period))
            if to > at and length >= max(min_words, min_periods * period) and not smaller:
                found.add((at, length, period))
            at = to + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def test_lyndon_lengths():
    rng = random.Random(1)
    for _ in range(500):
        word = [rng.randrange(rng.choice([1, 2, 3, 5])) for _ in range(rng.randint(0, 18))]
        rank = {letter: i for i, letter in enumerate(sorted(set(word)))}
        lyndon = lambda w: all(w < w[k:] for k in range(1, len(w)))
        longest = [max(j - i for j in range(i + 1, len(word) + 1) if lyndon(word[i:j])) for i in range(len(word))]
        assert lyndon_lengths([rank[x] for x in word]) == longest


def test_runs():
    rng = random.Random(2)
    for _ in range(800):
        word = [rng.randrange(rng.choice([1, 2, 3, 4])) for _ in range(rng.randint(0, 25))]
        part = word[:rng.randint(1, 6)]
        word = word[:5] + part * rng.randint(1, 6) + word[5:9] + part * 3
        for limits in ((6, 4), (2, 2), (5, 3)):
            assert periodic_runs(word, *limits) == plain_runs(word, *limits)


def test_collapsed_texts(spark, docs, texts):
    extra = [(100, "a b c " * 5 + "d"), (101, "x\ty\n" * 4 + "Ä " * 7), (101, "same id"), (None, "z " * 6)]
    rows = docs.union(spark.createDataFrame([(i, t, 0, "", "") for i, t in extra], docs.schema))
    expected = set()
    for i, text in [*texts, *extra]:
        words = [w.decode() for w in (text or "").encode().split()]  # at ASCII white space only
        runs = plain_runs(words, 6, 4)
        gone = {k for start, length, period in runs for k in range(start + period, start + length)}
        best = max(runs, key=lambda r: (r[1] / r[2], -r[0], -r[2]), default=None)
        expected.add((i, tuple(runs), best, " ".join(w for k, w in enumerate(words) if k not in gone)))
    out = collapse_runs(rows).collect()
    assert {(r.id, tuple(map(tuple, r.runs)), r.strongest and tuple(r.strongest), r.collapsed) for r in out} == expected
    assert len(out) == len(texts) + len(extra)
    assert collapse_runs(rows.limit(0)).collect() == []


def test_digests(spark):
    import hashlib

    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    rows = spark.createDataFrame([(1, "go " * 9 + "on"), (2, None)], "doc_id long, text string")
    first, second = run_digests(rows).orderBy("doc_id").collect()
    assert first[1:] == (1, 0, 9, 1, 9000, sha("0,9,1\n"), sha("go on"))
    assert second[1:] == (0, None, None, None, None, sha(""), sha(""))
