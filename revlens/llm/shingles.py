"""Word shingles of whole texts as 64-bit hashes, and their min-hash signatures.

Words are maximal runs of bytes other than space and the control characters
tab to carriage return, compared without regard to the case of A-Z. A
document's set holds the hash of every distinct run of five words; a text of
fewer words gives one hash for its whole sequence, a text without words none.
"""

from __future__ import annotations

import numpy as np

WIDTH = 5                # words in a shingle
HASHES = 200             # min-hash functions in a signature
_U = np.uint64

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[32, *range(9, 14)]] = True

_rng = np.random.default_rng(20_250_101)
_BYTE = _rng.integers(1, 2**63, 256, dtype=_U)
_PLACE = _rng.integers(1, 2**63, WIDTH, dtype=_U) | _U(1)
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)
_MULTIPLY = _rng.integers(0, 2**32, HASHES, dtype=np.uint32) | np.uint32(1)
_ADD = _rng.integers(0, 2**32, HASHES, dtype=np.uint32)
_powers = {"up": np.ones(1, _U), "down": np.ones(1, _U)}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64, at least n of each."""
    if len(_powers["up"]) < n:
        size = max(1 << 16, 1 << (n - 1).bit_length())
        for name, base in (("up", _BASE), ("down", _BASE_INVERSE)):
            steps = np.full(size, base, dtype=_U)
            steps[0] = 1
            _powers[name] = np.cumprod(steps, dtype=_U)
    return _powers["up"], _powers["down"]


def _mix(x: np.ndarray) -> np.ndarray:
    """Scatter the bits of 64-bit integers."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


def word_hashes(text: str | None) -> np.ndarray:
    """One 64-bit hash per word of the text, in order."""
    data = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), dtype=np.uint8)
    if not len(data):
        return np.empty(0, _U)
    space = _IS_SPACE[data]
    first = ~space
    first[1:] &= space[:-1]
    starts = np.flatnonzero(first)
    if not len(starts):
        return np.empty(0, _U)
    up, down = _power_tables(len(data))
    terms = _BYTE[_LOWER[data]] * up[:len(data)]
    terms[space] = 0
    return _mix(np.add.reduceat(terms, starts) * down[starts])


def shingle_set(text: str | None) -> np.ndarray:
    """Sorted distinct shingle hashes of a whole text."""
    words = word_hashes(text)
    if not len(words):
        return words
    if len(words) < WIDTH:
        total = np.array([len(words)], _U)
        for k in range(len(words)):
            total = _mix(total + _PLACE[k] * words[k:k + 1])
        return total
    n = len(words) - WIDTH + 1
    total = np.zeros(n, _U)
    for k in range(WIDTH):
        total += _PLACE[k] * words[k:k + n]
    total = np.sort(_mix(total))
    return total[np.append(True, total[1:] != total[:-1])]


def min_hashes(hashes: np.ndarray) -> np.ndarray:
    """The minimum of every hash function over a non-empty set, as 32-bit integers."""
    low = (hashes >> _U(32)).astype(np.uint32)
    least = np.full(HASHES, 0xFFFFFFFF, np.uint32)
    for at in range(0, len(low), 1024):
        np.minimum(least, (low[at:at + 1024, None] * _MULTIPLY + _ADD).min(axis=0), out=least)
    return least
