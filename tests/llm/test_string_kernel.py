"""The word kernel against its definition, and how often words are compared."""

import itertools
import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from feedforge.llm import string_kernel
from feedforge.llm.string_kernel import DECAY, ORDER, letters, similarities
from feedforge.llm.toxicity import WordMemory

# Words made up for the test; some have a zero character inside, others too few letters to compare.
WORDS = ["blockhead", "block-head", "blokhead", "dunce", "duncecap", "d\0unce", "oo", "", "ooooo", "été", "thunder", "hen"]


def by_definition(a, b):
    def weights(word):
        found = Counter()
        for at in itertools.combinations([i for i, c in enumerate(word) if c != "\0"], ORDER):
            found["".join(word[i] for i in at)] += DECAY ** (at[-1] - at[0] + 1)
        return found

    a, b = weights(a), weights(b)
    dot = lambda x, y: sum(x[s] * y[s] for s in x)
    return dot(a, b) / math.sqrt(dot(a, a) * dot(b, b)) if a and b else 0


def test_similarities_follow_the_definition():
    marks = ["dunce", "blockhead", "oo", "hundred"]
    out = similarities(letters(WORDS)[0], letters(marks)[0], overlap=0)
    assert out == pytest.approx(np.array([[by_definition(w, m) for m in marks] for w in WORDS]), abs=1e-5)


def test_landmarks_are_compared_together(monkeypatch):
    calls, kernel = [], string_kernel.kernel
    monkeypatch.setattr(string_kernel, "kernel", lambda codes, others: calls.append(len(codes)) or kernel(codes, others))
    marks = [f"mark{a}{b}" for a, b in itertools.combinations("abcdefgh", 2)]
    similarities(letters(WORDS + marks)[0], letters(marks)[0], overlap=0)
    assert len(calls) == 3  # words with themselves, landmarks with themselves, all pairs


def test_words_are_learned_once(monkeypatch):
    learned, learn = [], WordMemory.learn
    monkeypatch.setattr(WordMemory, "learn", lambda self, hashes, texts: learned.extend(texts) or learn(self, hashes, texts))
    memory = WordMemory(["blockhead"])
    first = memory.nearness(pa.array(["a blockhead", None, "what a Dunce", ""]))
    again = memory.nearness(pa.array(["zebra dunce", "A blockhead"]))
    assert sorted(learned) == ["a", "blockhead", "dunce", "what", "zebra"]
    assert (np.diff(memory.seen.astype(float)) > 0).all() and len(memory.seen) == 5
    assert (first[0] == again[1]).all() and first[0].all() and not first[1:].any() and not again[0].any()
