"""Document fingerprints by consistent weighted sampling.

A document is its five-word shingles, weighted by how often they occur. For every sample a
shingle draws two gamma values and a shift, all fixed by the shingle and the sample; the
shingle with the smallest value, together with its quantised weight, is the sample. Two
documents agree on a sample with a probability equal to their generalised Jaccard
similarity: shared weight over joint weight.

A text with fewer than five words is one shingle. All empty and null texts share one
fingerprint, which is like no other. Equal texts have equal fingerprints.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from cellscope.llm.words import mixed, window_hashes, word_hashes

SAMPLES = 64
SHINGLE = 5
_CHUNK = 1024

# Shingle and sample pick one of these triples; equal draws are settled by the smaller shingle.
_RNG = np.random.Generator(np.random.PCG64(1_812_433_253))
_POOL = 1 << 16
_RATE = _RNG.gamma(2.0, 1.0, _POOL).astype(np.float32)
_LOG_C = np.log(_RNG.gamma(2.0, 1.0, _POOL)).astype(np.float32)
_SHIFT = _RNG.random(_POOL).astype(np.float32)
_ONCE = _LOG_C + _RATE * (_SHIFT - 1)
_SEEDS = _RNG.integers(1, 2**63, SAMPLES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def samples(terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """A 16-bit code for each sample of a weighted set; ``terms`` are sorted hashes."""
    best = np.full(SAMPLES, np.inf, np.float32)
    term, level = np.zeros(SAMPLES, np.uint64), np.zeros(SAMPLES, np.int64)
    every = np.arange(SAMPLES)
    for at in range(0, terms.size, _CHUNK):
        own, heavy = terms[at : at + _CHUNK], np.flatnonzero(weights[at : at + _CHUNK] > 1)
        draw = (_SEEDS[:, None] * own >> np.uint64(48)).astype(np.int64)
        value = _ONCE[draw]
        steps = None
        if heavy.size:
            pick = draw[:, heavy]
            rate, shift = _RATE[pick], _SHIFT[pick]
            steps = np.floor(np.log(weights[at + heavy]).astype(np.float32) / rate + shift)
            value[:, heavy] = _LOG_C[pick] - rate * (steps - shift) - rate
        first = value.argmin(axis=1)
        lowest = value[every, first]
        new = lowest < best
        best[new], term[new] = lowest[new], own[first[new]]
        level[new] = 0
        if steps is not None:
            column = np.full(own.size, -1)
            column[heavy] = np.arange(heavy.size)
            at_heavy = new & (column[first] >= 0)
            level[at_heavy] = steps[at_heavy, column[first[at_heavy]]].astype(np.int64)
    return (mixed(term * _SEEDS + level.astype(np.uint64)) >> np.uint64(48)).astype(np.uint16)


def fingerprint_of(text: str | None) -> str:
    """Four hexadecimal digits for each sample."""
    words = word_hashes(text)
    if not words.size:
        return "0000" * SAMPLES
    terms, weights = np.unique(window_hashes(words, min(SHINGLE, words.size)), return_counts=True)
    return samples(terms, weights).astype(">u2").tobytes().hex()


def fingerprint(text: str) -> Column:
    """Fingerprint of a text column."""

    @F.pandas_udf("string")
    def draw(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([fingerprint_of(t) for t in texts], dtype=object)

    return draw(F.col(text))


def likeness(one: Column, other: Column) -> Column:
    """Share of equal samples of two fingerprints, from 0 to 1."""
    places = F.sequence(F.lit(1), F.lit(4 * SAMPLES), F.lit(4))
    equal = F.filter(places, lambda at: F.substring(one, at, F.lit(4)) == F.substring(other, at, F.lit(4)))
    return F.size(equal) / F.lit(float(SAMPLES))
