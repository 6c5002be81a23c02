"""64-bit hashes of the words and word shingles of many texts at once, with numpy."""

from __future__ import annotations

import numpy as np

_RNG = np.random.Generator(np.random.PCG64(20))
_BYTE = _RNG.integers(0, 2**64, 256, dtype=np.uint64)
_STEP = np.uint64(int(_RNG.integers(0, 2**63)) * 2 + 1)
_BLANK = np.zeros(256, dtype=bool)
_BLANK[[9, 10, 11, 12, 13, 32]] = True
_POWERS = np.ones(1, dtype=np.uint64)


def mix(x: np.ndarray, salt: int = 0) -> np.ndarray:
    """Spread every input bit over all output bits; another salt gives another hash."""
    x = x + np.uint64((0x9E3779B97F4A7C15 * (salt + 1)) % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(n: int) -> np.ndarray:
    global _POWERS
    if len(_POWERS) < n:
        steps = np.full(max(n, 1024), _STEP, dtype=np.uint64)
        steps[0] = 1
        _POWERS = np.cumprod(steps, dtype=np.uint64)
    return _POWERS


def word_hashes(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, text after text, and each text's first place there (and the end).

    Words are runs of anything but ASCII blanks; a null text has none.
    """
    parts = [(x or "").encode("utf-8", "surrogatepass") for x in texts]
    data = np.frombuffer(b" ".join(parts) + b" ", dtype=np.uint8)
    ends = np.cumsum([len(x) + 1 for x in parts], dtype=np.int64)
    inside = ~_BLANK[data]
    edge = np.diff(inside.view(np.int8), prepend=np.int8(0))
    first, last = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
    if not len(first):
        return np.empty(0, dtype=np.uint64), np.zeros(len(texts) + 1, dtype=np.int64)
    sizes = last - first
    letters = data[inside]
    at = np.concatenate([[0], np.cumsum(sizes)[:-1]])
    place = np.arange(len(letters)) - np.repeat(at, sizes)
    values = _BYTE[letters] * _powers(int(sizes.max()))[place]
    return mix(np.add.reduceat(values, at)), np.concatenate([[0], np.searchsorted(first, ends)])


def shingles(words: np.ndarray, bounds: np.ndarray, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words inside a text, and each text's first place there.

    A text with fewer words, but at least one, is one shingle.
    """
    count = np.diff(bounds)
    each = np.where(count > 0, np.maximum(count - size + 1, 1), 0)
    out = np.concatenate([[0], np.cumsum(each)])
    start = np.arange(out[-1]) - np.repeat(out[:-1], each) + np.repeat(bounds[:-1], each)
    end = np.repeat(bounds[1:], each)
    total = np.zeros(len(start), dtype=np.uint64)
    for step in range(size):
        at = start + step
        there = at < end
        total = total * _STEP
        total[there] += words[at[there]]
    return mix(total), out
