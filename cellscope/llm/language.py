"""Language identification with averaged hashed subword embeddings.

A text is the average of the embeddings of its hashed subwords (three and four bytes of the
lower-cased text, words bounded by spaces), and a linear softmax layer scores the languages.
Both are trained by stochastic gradient descent on a bounded sample of labelled rows. A part
of the sample is kept back to calibrate: it sets the softmax temperature and the score under
which a prediction is rejected.

Texts that are null or have no letter get ``und`` and score 0, and are rejected. Without any
labelled row, every text does. Whole texts are read, whatever their length.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellscope.llm.samples import bounded_sample
from cellscope.session import ensure_importable

BUCKETS = 4096
#: Labelled rows of each language that the model learns from.
SAMPLE = 600
#: Share of right predictions that calibration allows to be rejected.
REJECTED = 0.001
UNKNOWN = "und"

_WORD = re.compile(r"[^\W\d_]+").finditer
_BYTES = np.arange(256, dtype=np.uint32)
_BYTES[:97] = _BYTES[123:128] = 32
_SLICE = 1 << 20


def subword_counts(text: str) -> np.ndarray:
    """Counts of a text's hashed subwords."""
    raw = _BYTES[np.frombuffer(f" {text.lower()} ".encode("utf-8", "replace"), np.uint8)]
    counts = np.zeros(BUCKETS, np.int64)
    for at in range(0, raw.size, _SLICE):
        b = raw[at : at + _SLICE + 3]
        three = b[:-2] * np.uint32(0x9E3779B1) + b[1:-1] * np.uint32(0x85EBCA77) + b[2:] * np.uint32(0xC2B2AE3D)
        four = three[:-1] * np.uint32(5) + b[3:] * np.uint32(0x27D4EB2F)
        for grams in (three, four):
            counts += np.bincount((grams ^ (grams >> np.uint32(15))) * np.uint32(0x2C1B3C6D) >> np.uint32(20), minlength=BUCKETS)
    return counts


def averaged(text: str) -> np.ndarray:
    counts = subword_counts(text).astype(np.float32)
    return counts / counts.sum()


def softmax(logits: np.ndarray) -> np.ndarray:
    scores = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return scores / scores.sum(axis=-1, keepdims=True)


@dataclass
class LanguageModel:
    languages: list[str]
    table: np.ndarray  # each subword's embedding times the output layer, over the temperature
    bias: np.ndarray
    threshold: float

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """Language, score, and whether the score is high enough."""
        if not text or not self.languages or not any(c.isalpha() for found in _WORD(text) for c in found[0]):
            return UNKNOWN, 0.0, False
        scores = softmax(averaged(text) @ self.table + self.bias)
        best = int(scores.argmax())
        return self.languages[best], float(scores[best]), bool(scores[best] >= self.threshold)


def train(rows: np.ndarray, labels: list[str], size: int = 16, epochs: int = 40, rate: float = 0.2, seed: int = 7) -> LanguageModel:
    """Fits embeddings and output layer to averaged subword counts."""
    languages = sorted(set(labels))
    if not languages:
        return LanguageModel([], np.empty((BUCKETS, 0)), np.empty(0), 1.0)
    rng = np.random.default_rng(seed)
    target = np.searchsorted(languages, labels)
    order = rng.permutation(len(labels))
    back, own = order[: len(order) // 5], order[len(order) // 5 :]
    scale = np.float32(np.sqrt(BUCKETS))
    embed = rng.normal(0, 0.1, (BUCKETS, size)).astype(np.float32)
    out = rng.normal(0, 0.1, (size, len(languages))).astype(np.float32)
    bias = np.zeros(len(languages), np.float32)
    for epoch in range(epochs):
        step = np.float32(rate * (1 - epoch / epochs))
        rng.shuffle(own)
        for at in range(0, len(own), 32):
            part = own[at : at + 32]
            x = rows[part] * scale
            mean = x @ embed
            error = softmax(mean @ out + bias)
            error[np.arange(len(part)), target[part]] -= 1
            error /= len(part)
            back_out = mean.T @ error
            embed -= step * (x.T @ (error @ out.T))
            out -= step * back_out
            bias -= step * error.sum(axis=0)
    table = embed @ out * scale
    logits = rows[back] @ table + bias
    right = target[back]

    def loss(heat: float) -> float:
        return -float(np.log(softmax(logits / heat)[np.arange(len(back)), right] + 1e-12).mean())

    heat = min((0.25, 0.5, 1.0, 2.0, 4.0), key=loss) if len(back) else 1.0
    scores = softmax(logits / heat)
    good = scores.max(axis=1)[scores.argmax(axis=1) == right] if len(back) else np.empty(0)
    threshold = min(0.5, float(np.quantile(good, REJECTED))) if good.size else 0.0
    return LanguageModel(languages, (table / heat).astype(np.float32), bias / np.float32(heat), threshold)


def fit(docs: DataFrame, text: str = "text", lang: str = "lang", doc_id: str = "doc_id", sample: int = SAMPLE) -> LanguageModel:
    """Model of the languages that labelled rows name, from about ``sample`` rows of each."""
    ensure_importable(docs.sparkSession)

    @F.pandas_udf("binary")
    def features(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([averaged(t).tobytes() for t in texts], dtype=object)

    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), F.col(lang).alias("lang"))
    rows = bounded_sample(rows.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")), "lang", sample)

    def trained(own: pd.DataFrame) -> pd.DataFrame:
        own = own.sort_values(["doc_id", "lang"])
        matrix = np.frombuffer(b"".join(own["x"]), np.float32).reshape(-1, BUCKETS)
        model = train(matrix, own["lang"].tolist())
        return pd.DataFrame([(model.languages, model.table.tobytes(), model.bias.tobytes(), model.threshold)], columns=["languages", "table", "bias", "threshold"])

    # One task trains on the bounded sample; only the model, much smaller, comes back.
    found = rows.select("doc_id", "lang", features("text").alias("x")).groupBy().applyInPandas(trained, "languages array<string>, table binary, bias binary, threshold double").collect()
    if not found:
        return train(np.empty((0, BUCKETS), np.float32), [])
    languages, table, bias, threshold = found[0]
    return LanguageModel(list(languages), np.frombuffer(table, np.float32).reshape(BUCKETS, -1), np.frombuffer(bias, np.float32), threshold)


def with_language(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred``, ``lang_score`` and ``lang_accepted``; columns of these names are replaced."""
    ensure_importable(docs.sparkSession)

    @F.pandas_udf("lang string, score double, accepted boolean")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([model.predict(t) for t in texts], columns=["lang", "score", "accepted"])

    kept = [F.col(f"own.`{c}`") for c in docs.columns if c not in ("lang_pred", "lang_score", "lang_accepted")]
    found = docs.select(F.struct(*docs.columns).alias("own"), predict(F.col(text)).alias("found"))
    return found.select(*kept, F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("lang_score"), F.col("found.accepted").alias("lang_accepted"))
