"""Words of many texts at once, as numpy arrays over Arrow's UTF-8 bytes.

A word is a maximal run of bytes other than space, tab, newline, vertical tab, form feed
and carriage return.  UTF-8 never uses those byte values inside a longer character, so
byte positions and character boundaries agree.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are worked on in slices of about this many bytes, which bounds a task's memory.
SLICE_BYTES = 1 << 20

SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
#: For comparing wording alone: separates at ASCII punctuation too.
MARKS = SPACE | np.array([i < 128 and not chr(i).isalnum() for i in range(256)])
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32

#: Odd, and 5 modulo 8, so that its powers repeat only after 2**62 steps.
BASE = np.uint64(0x9E3779B97F4A7C15)
LINE_CODES = np.random.default_rng(20240607).integers(1, 2**63, 256).astype(np.uint64)
LINE_CODES[0x0A] = 0


class Words(NamedTuple):
    """``row`` is the text a word belongs to; ``start`` and ``end`` are byte positions in ``data``."""

    data: np.ndarray
    offsets: np.ndarray
    row: np.ndarray
    start: np.ndarray
    end: np.ndarray

    def first(self) -> np.ndarray:
        """Index of each text's first word, with the number of words appended."""
        return np.searchsorted(self.row, np.arange(len(self.offsets)))


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all texts one after another, and where each begins; null counts as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if texts.offset:
        texts = pa.concat_arrays([texts])
    _, ends, data = texts.buffers()
    offsets = np.frombuffer(ends, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)
    return raw[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(batches: Iterable[pa.RecordBatch], column: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``size`` bytes of text, or one longer text.  Of lists, ``size`` counts the elements."""
    for batch in batches:
        length = pc.list_value_length if pa.types.is_nested(batch[column].type) else pc.binary_length
        lengths = pc.fill_null(length(batch[column]), 0)
        ends = np.cumsum(lengths.to_numpy(zero_copy_only=False).astype(np.int64))
        at = 0
        while at < batch.num_rows:
            before = ends[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(ends, before + size, "right")))
            yield batch.slice(at, to - at)
            at = to


def split_words(texts: pa.Array, lower: bool = False, blank: np.ndarray = SPACE) -> Words:
    """Words of all texts; ``blank`` marks the bytes that separate them."""
    data, offsets = utf8(texts)
    if lower:
        data = LOWER[data]
    ink = ~blank[data]
    edges = offsets[offsets < len(data)]
    opens, closes = ink.copy(), ink.copy()
    opens[1:] &= ~ink[:-1]
    closes[:-1] &= ~ink[1:]
    opens[edges] = ink[edges]
    inner = edges[edges > 0] - 1
    closes[inner] = ink[inner]
    start = np.flatnonzero(opens)
    row = np.searchsorted(offsets, start, "right") - 1
    return Words(data, offsets, row, start, np.flatnonzero(closes) + 1)


def powers(n: int) -> np.ndarray:
    steps = np.full(max(n, 1), BASE)
    steps[0] = 1
    return np.multiply.accumulate(steps)


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes, without collisions."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def hash_spans(data: np.ndarray, start: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """One 64-bit hash per span, a polynomial over the codes of its bytes.

    A span reaches to the next one's start; bytes with code 0 at its end make no difference.
    """
    if not len(start):
        return np.empty(0, np.uint64)
    data = data[start[0]:]
    gaps = np.diff(start - start[0], append=len(data))
    within = np.arange(len(data)) - np.repeat(start - start[0], gaps)
    return mixed(np.add.reduceat(codes[data] * powers(int(gaps.max()))[within], start - start[0]))


def hash_words(words: Words, blank: np.ndarray = SPACE) -> np.ndarray:
    return hash_spans(words.data, words.start, np.where(blank, np.uint64(0), LINE_CODES))


def hash_lines(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """The text and the hash of each line that has a word."""
    breaks = np.flatnonzero(words.data == 0x0A) + 1
    start = np.unique(np.concatenate([breaks, words.offsets[:-1]]))
    start = start[start < len(words.data)]
    inked = np.diff(np.searchsorted(words.start, np.append(start, len(words.data)))) > 0
    row = np.searchsorted(words.offsets, start, "right") - 1
    return row[inked], hash_spans(words.data, start, LINE_CODES)[inked]


def hash_runs(hashes: np.ndarray, n: int) -> np.ndarray:
    """Rabin-Karp hash of every ``n`` consecutive word hashes, in order; empty if there are fewer."""
    if len(hashes) < n:
        return np.empty(0, np.uint64)
    scales = powers(2 * n)
    total = np.zeros(len(hashes) - n + 1, np.uint64)
    done, width, runs = 0, 1, hashes  # runs: hashes of every `width` words, doubled each time
    while width <= n:
        if n & width:
            total = total * scales[width] + runs[done:done + len(total)]
            done += width
        runs = runs[:-width] * scales[width] + runs[width:]
        width *= 2
    return mixed(total)


def hash_windows(words: Words, hashes: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every ``n`` consecutive words of one text, and the index of each window's first word."""
    at = np.flatnonzero(words.row[:len(words.row) - n + 1] == words.row[n - 1:]) if len(hashes) >= n else np.empty(0, int)
    return hash_runs(hashes, n)[at] if len(at) else np.empty(0, np.uint64), at
