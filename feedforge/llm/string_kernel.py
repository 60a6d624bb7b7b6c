"""The gap-weighted subsequence kernel between words, for many words at once."""

from __future__ import annotations

import numpy as np

#: Letters that two words must share in order, and the weight of each place that such a match spans.
ORDER, DECAY = 3, 0.6
#: Longer words are cut into pieces of this many characters that overlap by half.
PIECE = 24
#: Pairs of words that are compared at once.  Each numpy call costs about as much as the work on a thousand pairs.
PAIRS = 8_000


def letters(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Character codes of the words' pieces, padded with 0, and the word each piece belongs to."""
    cuts = [range(0, max(1, len(word) - PIECE // 2), PIECE // 2) for word in words]
    pieces = [word[at:at + PIECE] for word, cut in zip(words, cuts) for at in cut]
    width = max(map(len, pieces), default=0) or 1
    codes = np.array(pieces, f"U{width}").view(np.uint32).reshape(len(pieces), width)
    return codes, np.repeat(np.arange(len(words)), [len(cut) for cut in cuts])


def letter_mask(codes: np.ndarray) -> np.ndarray:
    """A bit for each letter that occurs, modulo 64."""
    bits = np.where(codes > 0, np.uint64(1) << (codes % 64).astype(np.uint64), np.uint64(0))
    return np.bitwise_or.reduce(bits, axis=1) if codes.shape[1] else np.zeros(len(codes), np.uint64)


def kernel(codes: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Kernel of each row of ``codes`` with the same row of ``others``.

    Sums DECAY ** (places spanned in both words) over all common subsequences of ORDER letters.
    """
    n, width = len(codes), others.shape[1]
    total, run = np.zeros((2, n), np.float32)
    partial = np.zeros((ORDER, width + 1, n), np.float32)  # by subsequence length, letters of the other word, word
    partial[0] = 1
    codes, others = np.ascontiguousarray(codes.T), np.ascontiguousarray(others.T)
    for letter in codes:
        equal = ((letter == others) & (letter > 0)).astype(np.float32)
        total += DECAY ** 2 * np.einsum("jn,jn->n", equal, partial[ORDER - 1, :-1])
        for length in range(ORDER - 1, 0, -1):
            gained = equal * partial[length - 1, :-1]
            gained *= DECAY
            partial[length, 1:] *= DECAY
            run[:] = 0
            for j in range(width):
                run += gained[j]
                run *= DECAY
                partial[length, j + 1] += run
    return total


def similarities(codes: np.ndarray, landmarks: np.ndarray, overlap: float = 0.7) -> np.ndarray:
    """Normalised kernel, 0 to 1, of every word with every landmark.

    A landmark is only compared with words that hold at least the share ``overlap`` of its letters; others count as 0.
    """
    out = np.zeros((len(codes), len(landmarks)), np.float32)
    masks, marks = letter_mask(codes), letter_mask(landmarks)
    need = np.ceil(overlap * np.bitwise_count(marks)).astype(int)
    close = np.bitwise_count(masks[:, None] & marks[None, :]) >= need[None, :]
    own = np.ones(len(codes), np.float32)
    some = np.flatnonzero(close.any(axis=1))
    for word in np.split(some, range(PAIRS, len(some), PAIRS)):
        own[word] = kernel(codes[word], codes[word])
    landmarks = np.take_along_axis(landmarks, np.argsort(landmarks == 0, axis=1, kind="stable"), axis=1)  # padding last
    scale, lengths = kernel(landmarks, landmarks), np.count_nonzero(landmarks, axis=1)
    by_length = np.argsort(lengths, kind="stable")  # so that pairs compared at once need little padding
    pairs = np.flatnonzero((close & (own > 0)[:, None] & (scale > 0)).T[by_length])
    for part in np.split(pairs, range(PAIRS, len(pairs), PAIRS)):
        place, word = np.divmod(part, len(codes) or 1)
        mark = by_length[place]
        near = kernel(codes[word], landmarks[mark, :lengths[mark].max(initial=0)])
        out[word, mark] = near / np.sqrt(own[word] * scale[mark])
    return out
