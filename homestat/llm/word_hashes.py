"""Words and word n-grams of a text as 64-bit integers."""

from __future__ import annotations

import numpy as np

# A word is an unbroken run of letters, digits, underscores and non-ASCII characters, in lower case.
_IN_WORD = np.array([b > 127 or b == 95 or chr(b).isalnum() for b in range(256)])
_BYTE_CODE = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)
_STEP = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers evenly."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(text: str | None) -> np.ndarray:
    """One hash per word, in text order; a word has the same hash on every machine."""
    data = np.frombuffer((text or "").lower().encode("utf-8", "replace"), dtype=np.uint8)
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = _IN_WORD[data]
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, lengths = edges[::2], edges[1::2] - edges[::2]
    if not len(starts):
        return np.empty(0, np.uint64)
    at = np.flatnonzero(inside[1:-1])
    powers = np.cumprod(np.full(lengths.max(), _STEP))
    codes = _BYTE_CODE[data[at]] * powers[at - np.repeat(starts, lengths)]
    return mix(np.add.reduceat(codes, np.cumsum(lengths) - lengths))


def window_hashes(words: np.ndarray, offsets: list[int]) -> np.ndarray:
    """Hash of the words at ``offsets`` from each position where the whole window fits."""
    count = len(words) - max(offsets)
    if count <= 0:
        return np.empty(0, np.uint64)
    total = np.zeros(count, np.uint64)
    for k in offsets:
        total = total * _STEP + words[k:k + count]
    return mix(total)


def ngram_set(text: str | None, n: int) -> np.ndarray:
    """Sorted distinct n-gram hashes; a text of fewer than n words counts as one n-gram, an empty one has none."""
    words = word_hashes(text)
    return np.unique(window_hashes(words, list(range(min(n, len(words)))))) if len(words) else words
