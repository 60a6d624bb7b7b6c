"""Shingle sets of texts and their one-permutation MinHash sketches, as numpy arrays."""

from __future__ import annotations

import numpy as np

from feedforge.llm.words import Words, hash_runs, hash_words, hash_windows, mixed

BANDS, ROWS = 40, 6
BINS = BANDS * ROWS
#: For each bin, the order in which it looks for a filled one if it is empty itself.
SEARCH = np.stack([np.random.default_rng(i).permutation(BINS) for i in range(BINS)])
EMPTY = np.uint64(2**64 - 1)


def shingle_sets(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text in order, and the text each belongs to.

    A text with fewer than ``size`` words has its whole sequence as one shingle, and none if it has no words.
    """
    hashes = hash_words(words)
    shingles, at = hash_windows(words, hashes, size)
    row = words.row[at]
    first = words.first()
    counts = np.diff(first)
    short = np.flatnonzero((counts > 0) & (counts < size))
    whole = [hash_runs(hashes[first[i]:first[i + 1]], int(counts[i]))[0] + np.uint64(counts[i]) for i in short]
    shingles = np.concatenate([shingles, np.array(whole, np.uint64)])
    row = np.concatenate([row, short])
    order = np.lexsort((shingles, row))
    shingles, row = shingles[order], row[order]
    new = np.ones(len(row), bool)
    new[1:] = (shingles[1:] != shingles[:-1]) | (row[1:] != row[:-1])
    return shingles[new], row[new]


def sketch(shingles: np.ndarray, row: np.ndarray, texts: int) -> np.ndarray:
    """The least shingle in each of `BINS` equal parts of the hash range, for every text.

    Empty bins are densified: each borrows from the first filled bin in its own random order, which is the same for all
    texts, so that two texts agree in a bin with a probability equal to the similarity of their sets.
    """
    bins = ((shingles >> np.uint64(32)) * np.uint64(BINS)) >> np.uint64(32)
    least = np.full(texts * BINS, EMPTY)
    cell = row * BINS + bins.astype(np.int64)
    if len(cell):  # in order of text and hash: the first of each cell is the least
        first = np.concatenate([[True], cell[1:] != cell[:-1]])
        least[cell[first]] = shingles[first]
    least = least.reshape(texts, BINS)
    filled = least != EMPTY
    text, gap = np.nonzero(~filled & filled.any(axis=1)[:, None])
    for step in range(BINS):
        if not len(text):
            break
        source = SEARCH[gap, step]
        found = filled[text, source]
        least[text[found], gap[found]] = least[text[found], source[found]]
        text, gap = text[~found], gap[~found]
    return least


def band_keys(least: np.ndarray) -> np.ndarray:
    """One 64-bit key per text and band; two texts share it if they agree in all of the band's bins."""
    keys = np.tile(np.arange(1, BANDS + 1, dtype=np.uint64), (len(least), 1))
    for values in np.moveaxis(least.reshape(len(least), BANDS, ROWS), 2, 0):
        keys = mixed(keys * np.uint64(0x9E3779B97F4A7C15) + values)
    return keys
