"""Sets of word shingles as sorted 64-bit hashes, computed on whole texts with numpy."""

from __future__ import annotations

import numpy as np

_RANDOM = np.random.default_rng(20240607)
BYTE = _RANDOM.integers(1, 1 << 63, 256, dtype="u8")
BYTE[65:91] = BYTE[97:123]
PLACE = _RANDOM.integers(1, 1 << 63, 256, dtype="u8") | np.uint64(1)
WORD = _RANDOM.integers(1, 1 << 63, 64, dtype="u8") | np.uint64(1)
SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that sums and remainders of them look random."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(text: str) -> np.ndarray:
    """A hash of each word, where words end at ASCII white space and A-Z count as a-z."""
    raw = np.frombuffer(text.encode(), "u1")
    inside = ~SPACE[raw]
    edge = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    start, length = edge[::2], edge[1::2] - edge[::2]
    if not len(start):
        return np.zeros(0, "u8")
    place = np.arange(length.sum()) - np.repeat(np.cumsum(length) - length, length)
    weight = PLACE[place & 255]
    if length.max() > len(PLACE):
        far = place >= len(PLACE)
        weight[far] = mix(place[far].astype("u8")) | np.uint64(1)
    return mix(np.add.reduceat(BYTE[raw[inside]] * weight, np.cumsum(length) - length) + length.astype("u8"))


def shingle_set(text: str | None, width: int) -> np.ndarray:
    """The distinct runs of ``width`` words, sorted; a shorter text is one run, a text without words none."""
    words = word_hashes(text or "")
    runs = max(len(words) - width + 1, min(len(words), 1))
    if not runs:
        return words
    total = np.full(runs, min(len(words), width), "u8")
    for k in range(min(len(words), width)):
        total += words[k:k + runs] * WORD[k]
    return np.unique(mix(total))
