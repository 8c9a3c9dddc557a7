"""Word hashes of many texts at once, on their UTF-8 bytes."""

from __future__ import annotations

import numpy as np

_BYTE = np.arange(256)
#: Each byte's value in a hash; A-Z count as a-z.
LOWER = np.where((_BYTE >= 65) & (_BYTE <= 90), _BYTE + 32, _BYTE).astype(np.uint64) + np.uint64(1)
MULTIPLIER = 0x100000001B3


def _powers(base: int) -> np.ndarray:
    values, at = [], 1
    for _ in range(1024):
        values.append(at)
        at = at * base % 2**64
    return np.array(values, dtype=np.uint64)


_NEAR, _FAR = _powers(MULTIPLIER), _powers(pow(MULTIPLIER, 1024, 2**64))


def scramble(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly, one to one."""
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


def word_spans(word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of True; the first and last byte must be False."""
    edges = np.flatnonzero(word[1:] != word[:-1]) + 1
    return edges[::2], edges[1::2]


def word_hashes(data: np.ndarray, word: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """One hash for each run of True in ``word``, given the runs' lengths."""
    if not len(lengths):
        return np.zeros(0, dtype=np.uint64)
    firsts = np.cumsum(lengths) - lengths
    within = np.arange(int(lengths.sum())) - np.repeat(firsts, lengths)
    values = LOWER[data[word]] * _NEAR[within & 1023]
    if lengths.max() > 1024:
        values *= _FAR[(within >> 10) & 1023]
    return scramble(np.add.reduceat(values, firsts) + lengths.astype(np.uint64))
