"""Isolation forest (Liu, Ting and Zhou, ICDM 2008) as Spark jobs.

Fitting: every tree draws up to ``max_samples`` rows without replacement, chosen by
the smallest ``xxhash64(key, seed, tree)`` values, so the sample never depends on how
rows are partitioned. All rows take part for every tree. Each tree is grown in
its own ``applyInPandas`` group (at most ``max_samples`` rows) on a random subset of
the features, with random split values between the node's minimum and maximum and a
height limit of ceil(log2(sample size)).

Scoring: path length = depth + c(leaf size), where c(n) is the mean path length of an
unsuccessful binary search. raw = -2^(-mean path / c(sample size)); the offset is the
``contamination`` quantile of raw on the training rows; score = raw - offset, negative
is anomalous, and prediction is -1 for negative scores, else 1. The node table is
bounded by trees x (2 x max_samples - 1) rows, so it is broadcast to the scoring UDF.
"""

from __future__ import annotations

import dataclasses
import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellscope.models.trees import NODE_SCHEMA, NodeArrays
from cellscope.session import ensure_importable

EULER_GAMMA = 0.5772156649


def average_path_length(n: np.ndarray | float) -> np.ndarray:
    """c(n): 0 for n <= 1, 1 for n = 2, else 2 H(n-1) - 2 (n-1) / n with H(i) ~ ln i + gamma."""
    n = np.asarray(n, dtype=float)
    out = np.zeros_like(n)
    two = n == 2
    big = n > 2
    out[two] = 1.0
    out[big] = 2.0 * (np.log(n[big] - 1.0) + EULER_GAMMA) - 2.0 * (n[big] - 1.0) / n[big]
    return out


@dataclass(frozen=True)
class IsolationForestModel:
    features: tuple[str, ...]
    nodes: pd.DataFrame
    sample_size: int
    offset: float
    contamination: float

    def arrays(self) -> NodeArrays:
        return NodeArrays.from_frame(self.nodes)

    def raw_score_column(self, spark, cols: Sequence[Column]) -> Column:
        """Column expression of the raw score -2^(-E[h]/c(psi)); null when any feature is null."""
        ensure_importable(spark)
        arrays = spark.sparkContext.broadcast(self.arrays())
        norm = float(average_path_length(np.array([self.sample_size]))[0])

        @F.pandas_udf(T.DoubleType())
        def raw_score(*series: pd.Series) -> pd.Series:
            x = np.column_stack([s.to_numpy(dtype=float, na_value=np.nan) for s in series])
            out = np.full(len(x), np.nan)
            ok = ~np.isnan(x).any(axis=1)
            if ok.any():
                depth = arrays.value.mean(x[ok])
                out[ok] = -np.power(2.0, -depth / norm)
            return pd.Series(out)

        return raw_score(*cols)

    def score_column(self, spark, cols: Sequence[Column] | None = None) -> Column:
        cols = list(cols) if cols is not None else [F.col(c) for c in self.features]
        return self.raw_score_column(spark, cols) - F.lit(self.offset)

    def score(self, df: DataFrame, score_col: str = "score", prediction_col: str = "prediction") -> DataFrame:
        scored = df.withColumn(score_col, self.score_column(df.sparkSession))
        return scored.withColumn(prediction_col, predict_from_score(F.col(score_col)))


def predict_from_score(score: Column) -> Column:
    return F.when(score.isNull(), F.lit(None)).when(score < 0, F.lit(-1)).otherwise(F.lit(1)).cast("int")


def _grow_tree(rows: np.ndarray, feature_ids: np.ndarray, rng: np.random.Generator, height_limit: int) -> list:
    """Nodes of one isolation tree as tuples (node, feature, threshold, left, right, value, depth)."""
    nodes: list[tuple] = []
    stack = [(0, np.arange(len(rows)), 0)]
    next_id = 1
    while stack:
        node_id, idx, depth = stack.pop()
        size = len(idx)
        split = None
        if depth < height_limit and size > 1:
            for f in rng.permutation(feature_ids):
                col = rows[idx, f]
                lo, hi = col.min(), col.max()
                if hi > lo:
                    thr = rng.uniform(lo, hi)
                    split = (int(f), float(thr), col <= thr)
                    break
        if split is None:
            value = depth + float(average_path_length(np.array([size]))[0])
            nodes.append((node_id, -1, 0.0, -1, -1, value, depth))
            continue
        f, thr, go_left = split
        left_id, right_id = next_id, next_id + 1
        next_id += 2
        nodes.append((node_id, f, thr, left_id, right_id, 0.0, depth))
        stack.append((right_id, idx[~go_left], depth + 1))
        stack.append((left_id, idx[go_left], depth + 1))
    return nodes


def with_offset(model: IsolationForestModel, raw: DataFrame) -> IsolationForestModel:
    """The model with its offset taken from the ``raw`` scores of its training rows."""
    offset = raw.agg(F.percentile_approx("raw", model.contamination, 1_000_000).alias("q")).collect()[0]["q"]
    return dataclasses.replace(model, offset=float(offset))


def fit(df: DataFrame, features: Sequence[str], **params) -> IsolationForestModel:
    """Fit on the rows of ``df``, with the parameters of ``grow``."""
    model = grow(df, features, **params)
    return with_offset(model, df.select(model.raw_score_column(df.sparkSession, [F.col(c) for c in model.features]).alias("raw")))


def grow(
    df: DataFrame,
    features: Sequence[str],
    key: str = "measure_date",
    n_estimators: int = 200,
    max_samples: int = 256,
    contamination: float = 0.05,
    max_features: float = 0.8,
    seed: int = 42,
) -> IsolationForestModel:
    """The forest grown on the rows of ``df``, with an offset of 0; ``key`` identifies a row for hash sampling."""
    features = tuple(features)
    data = df.select(F.col(key).alias("_key"), *[F.col(c).cast("double").alias(c) for c in features]).na.drop()
    n = data.count()
    if n == 0:
        raise ValueError("no complete training rows")
    psi = min(max_samples, n)
    height_limit = int(math.ceil(math.log2(max(psi, 2))))
    n_feat = max(1, int(max_features * len(features)))

    # A tree takes its psi lowest hashes. A row is kept only for trees in which its hash is
    # below the bound that about eight times as many rows meet, so the sample stays the same.
    bound = int(min(1.0, 8 * psi / n) * (2**64 - 2**12)) - 2**63
    trees = F.explode(F.sequence(F.lit(0), F.lit(n_estimators - 1)))
    per_tree = data.select(trees.alias("tree"), "_key", *features).withColumn("_th", F.xxhash64(F.col("_key"), F.lit(seed), F.col("tree")))
    if 8 * psi < n:
        per_tree = per_tree.where(F.col("_th") <= F.lit(bound))
    ranked = per_tree.withColumn(
        "_r", F.row_number().over(Window.partitionBy("tree").orderBy("_th", "_key"))
    ).filter(F.col("_r") <= psi)

    feat_names = list(features)

    def grown(pdf: pd.DataFrame) -> pd.DataFrame:
        tree = int(pdf["tree"].iloc[0])
        rng = np.random.default_rng([seed, tree])
        subset = np.sort(rng.choice(len(feat_names), n_feat, replace=False))
        rows = pdf[feat_names].to_numpy(dtype=float)
        nodes = _grow_tree(rows, subset, rng, height_limit)
        out = pd.DataFrame(nodes, columns=["node", "feature", "threshold", "left", "right", "value", "depth"])
        out.insert(0, "tree", tree)
        return out

    ensure_importable(df.sparkSession)
    node_df = ranked.select("tree", *features).groupBy("tree").applyInPandas(grown, NODE_SCHEMA)
    nodes = node_df.toPandas()  # bounded: at most trees x (2 psi - 1) rows
    return IsolationForestModel(features, nodes, psi, 0.0, contamination)
