"""Words of whole texts as arrays of 64-bit hashes.

A word is a run of characters other than ASCII white space. Hashing works on the bytes of
the text at once, so its cost is a few array passes whatever the number of words.
"""

from __future__ import annotations

import numpy as np

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_VALUES = np.random.Generator(np.random.PCG64(20_240_229)).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_FOLDED = _VALUES.copy()
_FOLDED[65:91] = _VALUES[97:123]
_STEP = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xBF58476D1CE4E5B9)


def _powers(n: int) -> np.ndarray:
    out = np.full(n, _STEP, np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


_POWERS = _powers(4096)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit values over all others."""
    values = (values ^ (values >> np.uint64(32))) * _MIX
    return values ^ (values >> np.uint64(29))


def word_hashes(text: str | None, fold: bool = False) -> np.ndarray:
    """Hash of each word of a text in order; ``fold`` lower-cases A-Z."""
    raw = np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)
    inside = np.flatnonzero(~_SPACE[raw])
    if not inside.size:
        return np.empty(0, np.uint64)
    first = np.flatnonzero(np.diff(inside, prepend=-2) > 1)
    lengths = np.diff(first, append=inside.size)
    place = np.arange(inside.size) - np.repeat(first, lengths)
    longest = int(lengths.max())
    powers = _POWERS if longest <= _POWERS.size else _powers(longest)
    return mixed(np.add.reduceat((_FOLDED if fold else _VALUES)[raw[inside]] * powers[place], first))


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every window of ``size`` consecutive words; none if there are fewer words."""
    if words.size < size:
        return np.empty(0, np.uint64)
    # Windows of 1, 2, 4, ... words double up; those that make up ``size`` are joined.
    total, done, part, width, factor = None, 0, words, 1, int(_STEP)
    shift = 1
    while True:
        if size & width:
            n = words.size - done - width + 1
            total = part[:n] if total is None else total[:n] + part[done : done + n] * np.uint64(shift)
            done += width
            shift = shift * factor % 2**64
        if done == size:
            return mixed(total)
        part = part[:-width] + part[width:] * np.uint64(factor)
        width, factor = 2 * width, factor * factor % 2**64


def shingle_set(words: np.ndarray, size: int) -> np.ndarray:
    """Distinct shingles, sorted; a shorter text is one shingle, an empty one has none."""
    return np.unique(window_hashes(words, min(size, words.size))) if words.size else words
