"""Values of texts that are put together from values of their words, each word worked out once.

Most words of a corpus are seen again and again. A word is looked up by a 64-bit hash of its
bytes, for a whole batch of texts at a time, and only new words are worked out. A word here
begins with the white space before it, so the words of a text join to the whole text.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from cellscope.llm.words import mixed

_VALUES = np.random.Generator(np.random.PCG64(20_270_110)).integers(1, 2**63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
#: Spaces and line feeds begin a word; other white space stays inside one.
_BEGINS = np.isin(np.arange(256), [0x20, 0x0A])
_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


def word_begins(raw: np.ndarray) -> np.ndarray:
    """Which UTF-8 bytes begin a word: white space that follows anything but white space."""
    before = np.empty_like(raw)
    before[:1], before[1:] = 0x20, raw[:-1]
    # Of letters beyond ASCII only those that begin with 0xC3 are told from wide white space.
    lead = np.zeros_like(raw)
    lead[2:] = raw[:-2]
    return _BEGINS[raw] & ~_SPACE[before] & ((before < 0x80) | (lead == 0xC3))


class Lists:
    """Many short arrays in one flat array."""

    def __init__(self, values: np.ndarray, sizes: np.ndarray):
        self.values, self.sizes = values, np.asarray(sizes, np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes

    def extended(self, more: Lists) -> Lists:
        return Lists(np.concatenate([self.values, more.values]), np.concatenate([self.sizes, more.sizes]))

    def gathered(self, places: np.ndarray) -> np.ndarray:
        """The arrays at some places, one after the other."""
        sizes = self.sizes[places]
        shift = np.cumsum(sizes) - sizes
        return self.values[np.repeat(self.starts[places] - shift, sizes) + np.arange(int(sizes.sum()))]


class WordMemo:
    """Values per word, for texts that begin with a space.

    ``learn`` takes some words and returns one or more ``Lists`` with an array for each word.
    At most ``limit`` words are known before the memo starts afresh.
    """

    def __init__(self, learn: Callable[[list[str]], list[Lists]], limit: int = 1_000_000):
        self.learn, self.limit = learn, limit
        self.powers = self.inverses = np.ones(1, np.uint64)
        self._forget()

    def _forget(self) -> None:
        self.names = np.empty(0, np.uint64)
        self.places = np.empty(0, np.int64)
        self.columns: list[Lists] = []

    def _names(self, raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        if raw.size >= self.powers.size:
            self.powers, self.inverses = (_powers(base, 2 * raw.size) for base in (_BASE, _INVERSE))
        sums = np.zeros(raw.size + 1, np.uint64)
        np.cumsum(_VALUES[raw] * self.powers[: raw.size], out=sums[1:])
        return mixed((sums[ends] - sums[starts]) * self.inverses[starts] + (ends - starts).astype(np.uint64))

    def words_of(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Place of each word in the memo's columns, text by text, and the number of words of each text."""
        coded = [text.encode() for text in texts]
        joined = b"".join(coded)
        raw = np.frombuffer(joined, np.uint8)
        lengths = np.array([len(own) for own in coded], np.int64)
        first = np.cumsum(lengths) - lengths
        begins = word_begins(raw)
        begins[first[lengths > 0]] = True
        starts = np.flatnonzero(begins)
        ends = np.append(starts[1:], raw.size)[: starts.size]
        names, where, found = np.unique(self._names(raw, starts, ends), return_index=True, return_inverse=True)
        if self.names.size + names.size > self.limit:
            self._forget()
        new = ~np.isin(names, self.names, assume_unique=True)
        if new.any() or not self.columns:
            words = [joined[a:b].decode() for a, b in zip(starts[where[new]].tolist(), ends[where[new]].tolist(), strict=True)]
            more = self.learn(words)
            self.columns = [old.extended(own) for old, own in zip(self.columns, more, strict=True)] if self.columns else more
            known = np.concatenate([self.names, names[new]])
            order = np.argsort(known)
            self.places = np.concatenate([self.places, np.arange(self.names.size, known.size)])[order]
            self.names = known[order]
        count = np.diff(np.searchsorted(starts, np.append(first, raw.size)))
        return self.places[np.searchsorted(self.names, names)[found]], count


def ends_by_text(sizes: np.ndarray, count: np.ndarray) -> np.ndarray:
    """Where the values of each text end, for the number of values per word and of words per text."""
    return np.append(0, np.cumsum(sizes))[np.cumsum(count)]
