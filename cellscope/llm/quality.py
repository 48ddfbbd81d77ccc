"""Text quality with a factorisation machine.

A document is a vector of hashed words, statistics of its structure and numeric metadata.
The machine adds to a linear score the interactions of all pairs of features, each the
product of two low-rank vectors. The sum of squares identity gives all pairs in time linear
in the features: half of (sum of v x) squared minus the sum of (v x) squared.

The model learns from a bounded sample of labelled rows, in which rare labels are more
frequent than in all rows; its bias is then set back by the difference in log odds, so scores
do not depend on how many labelled rows there are. Null texts count as empty, missing
metadata as its mean; every document gets a score between 0 and 1. Without labels of both
kinds every score is 0.5.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellscope.llm.samples import bounded_sample
from cellscope.llm.words import shingle_set, word_hashes
from cellscope.session import ensure_importable

WORD_BUCKETS = 2048
#: Labelled rows of each kind that the model learns from.
SAMPLE = 2000

_GROUPS = np.zeros((256, 8), np.float32)
_GROUPS[ord("a") : ord("z") + 1, 0] = 1
_GROUPS[ord("A") : ord("Z") + 1, 1] = 1
_GROUPS[ord("0") : ord("9") + 1, 2] = 1
_GROUPS[[ord(c) for c in ".,;:?'\"-()"], 3] = 1
_GROUPS[[ord(c) for c in "#$%&*+=<>@^_~\\/`"], 4] = 1
_GROUPS[[ord(c) for c in "!|[]{}"], 5] = 1
_GROUPS[[9, 10, 11, 12, 13, 32], 6] = 1
_GROUPS[128:, 7] = 1


def structure(text: str, words: np.ndarray) -> list[float]:
    """Shares of kinds of characters, lengths, and how much of the text repeats itself."""
    raw = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    shares = np.bincount(raw, minlength=256) @ _GROUPS / max(raw.size, 1)
    lines = [line for line in text.split("\n") if line.strip()]
    return [
        *np.sqrt(shares),
        np.log1p(words.size),
        raw.size / max(words.size, 1),
        np.log1p(len(lines)),
        np.log1p(words.size / max(len(lines), 1)),
        1 - len(set(lines)) / max(len(lines), 1),
        np.unique(words).size / max(words.size, 1),
        shingle_set(words, 3).size / max(words.size, 1),
    ]


STRUCTURE = 15


def features(text: str | None, metadata: Sequence[float | None]) -> np.ndarray:
    """Hashed words of length one, then structure, then metadata (missing: not a number)."""
    words = word_hashes(text, fold=True)
    counts = np.log1p(np.bincount((words >> np.uint64(40)).astype(np.int64) % WORD_BUCKETS, minlength=WORD_BUCKETS))
    own = [np.nan if v is None else np.sign(v) * np.log1p(abs(v)) for v in metadata]
    return np.concatenate([counts / max(np.linalg.norm(counts), 1e-9), structure(text or "", words), own]).astype(np.float32)


@dataclass
class QualityModel:
    mean: np.ndarray
    spread: np.ndarray
    bias: float
    linear: np.ndarray
    factors: np.ndarray

    def scaled(self, rows: np.ndarray) -> np.ndarray:
        """Statistics and metadata on a common scale; missing values become the mean."""
        rest = np.clip((rows[:, WORD_BUCKETS:] - self.mean) / self.spread, -5, 5)
        return np.concatenate([rows[:, :WORD_BUCKETS], np.nan_to_num(rest)], axis=1)

    def score(self, rows: np.ndarray) -> np.ndarray:
        x = self.scaled(rows)
        return 1 / (1 + np.exp(-self.raw(x)))

    def raw(self, x: np.ndarray) -> np.ndarray:
        pairs = ((x @ self.factors) ** 2 - (x**2) @ (self.factors**2)).sum(axis=1) / 2
        return np.clip(self.bias + x @ self.linear + pairs, -30, 30)


def train(rows: np.ndarray, labels: np.ndarray, rank: int = 6, epochs: int = 30, rate: float = 0.05, decay: float = 1e-4, seed: int = 11) -> QualityModel:
    """Fits the machine by AdaGrad on the log loss."""
    width = rows.shape[1]
    rest = rows[:, WORD_BUCKETS:]
    seen = np.isfinite(rest)
    count = np.maximum(seen.sum(axis=0), 1)
    mean = np.where(seen, rest, 0).sum(axis=0) / count
    spread = np.sqrt(np.where(seen, (rest - mean) ** 2, 0).sum(axis=0) / count) + 1e-3
    rng = np.random.default_rng(seed)
    model = QualityModel(mean, spread, 0.0, np.zeros(width, np.float32), rng.normal(0, 0.01, (width, rank)).astype(np.float32))
    if np.unique(labels).size < 2:
        model.factors[:] = 0
        return model
    x = model.scaled(rows)
    model.bias = float(np.log(labels.mean() / (1 - labels.mean())))
    seen_linear, seen_factors = np.full(width, 1e-6, np.float32), np.full((width, rank), 1e-6, np.float32)
    for _ in range(epochs):
        order = rng.permutation(len(labels))
        for at in range(0, len(order), 64):
            part = x[order[at : at + 64]]
            error = 1 / (1 + np.exp(-model.raw(part))) - labels[order[at : at + 64]]
            error = (error / len(part)).astype(np.float32)
            linear = part.T @ error + decay * model.linear
            squares = (part**2).T @ error
            factors = part.T @ (error[:, None] * (part @ model.factors)) - squares[:, None] * model.factors + decay * model.factors
            seen_linear += linear**2
            seen_factors += factors**2
            model.linear -= rate * linear / np.sqrt(seen_linear)
            model.factors -= rate * factors / np.sqrt(seen_factors)
            model.bias -= rate * float(error.sum())
    return model


def _metadata(columns: Sequence[str]) -> Column:
    return F.array(*[F.col(c).cast("double") for c in columns]) if columns else F.array().cast("array<double>")


def fit(
    docs: DataFrame, labels: DataFrame, label: str = "quality", text: str = "text", metadata: Sequence[str] = (), doc_id: str = "doc_id", sample: int = SAMPLE
) -> QualityModel:
    """Model of a 0/1 label, from about ``sample`` labelled rows of each kind; of repeated labels the mean decides."""
    ensure_importable(docs.sparkSession)

    @F.pandas_udf("binary")
    def vectors(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for texts, rest in batches:
            yield pd.Series([features(t, m).tobytes() for t, m in zip(texts, rest, strict=True)], dtype=object)

    known = labels.where(F.col(label).isNotNull() & F.col(doc_id).isNotNull()).groupBy(F.col(doc_id).alias("_id"))
    chosen = bounded_sample(known.agg((F.avg(label) >= 0.5).cast("int").alias("_label")), "_label", sample, "_id")
    # At most about twice ``sample`` pairs of id and label, so they can go to every task.
    source = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), _metadata(metadata).alias("metadata"))
    rows = source.join(F.broadcast(chosen), F.col("doc_id") == F.col("_id"))
    found = rows.select("_id", "_label", vectors("text", "metadata").alias("x"), "sample_weight").collect()
    found.sort(key=lambda r: (r[0], r.x))
    width = WORD_BUCKETS + STRUCTURE + len(metadata)
    model = train(np.frombuffer(b"".join(r.x for r in found), np.float32).reshape(-1, width), np.array([r[1] for r in found], np.float32))
    stands_for = {r[1]: r.sample_weight for r in found}
    if len(stands_for) == 2:
        model.bias += float(np.log(stands_for[1] / stands_for[0]))
    return model


def with_quality(docs: DataFrame, model: QualityModel, text: str = "text", metadata: Sequence[str] = (), score: str = "score") -> DataFrame:
    """``docs`` with a quality score; a column of that name is replaced."""
    ensure_importable(docs.sparkSession)

    @F.pandas_udf("double")
    def rate(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for texts, rest in batches:
            scores = [model.score(features(t, m)[None])[0] for t, m in zip(texts, rest, strict=True)]
            yield pd.Series(scores, dtype="float64")

    return docs.withColumn(score, rate(F.col(text), _metadata(metadata)))
