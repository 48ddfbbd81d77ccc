"""Models over many area series: boosted traffic trees and isolation-forest scores per area.

Areas are dealt into blocks by a hash of their id, so that a block holds about
``BLOCK_ROWS`` training rows however many areas there are. Each block fits its own boosted
trees in one task and all blocks fit at once; an area's series is never split. Boosting starts
from the area's mean training traffic, which is also a feature. An area without training rows
starts from its own latest seven-day mean and is scored by the trees of its block.

The isolation forest is one for all areas. What is abnormal differs by area, so its score is
shifted by a quantile of the area's own training rows, taken from mergeable summaries.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellscope.models.boosting import BoostingParams
from cellscope.models.iforest import IsolationForestModel, with_offset
from cellscope.models.trees import NODE_SCHEMA, NodeArrays
from cellscope.session import ensure_importable
from cellscope.sources.store import stored

#: Training rows of one block; an area's rows are one per day.
BLOCK_ROWS = 20_000
#: Values between which a tree can split a feature.
BINS = 64
LEVEL = "area_level"
#: Summaries of up to this many values per area give exact quantiles.
EXACT_ROWS = 10_000


def _cuts(values: np.ndarray) -> np.ndarray:
    """Thresholds between about equally many values."""
    distinct = np.unique(values)
    if distinct.size <= BINS:
        return distinct[:-1]
    return np.unique(np.quantile(values, np.arange(1, BINS) / BINS, method="lower"))


def _grow(bins: np.ndarray, residual: np.ndarray, rows: np.ndarray, features: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """A tree grown level by level: split feature and bin of each node, the mean residual of each, and the leaf of every row.

    ``bins`` has a line for each feature. The tree learns from ``rows`` only. Node ``n`` has the
    children ``2 n + 1`` and ``2 n + 2``; a leaf has the feature -1. Means are drawn towards 0 as
    by one more row without residual.
    """
    nodes = 2 ** (depth + 1) - 1
    feature, cut = np.full(nodes, -1), np.zeros(nodes, np.int64)
    total, count = np.zeros(nodes), np.zeros(nodes)
    place = np.zeros(residual.size, np.int64)
    flat, own, codes = bins.ravel(), residual[rows], bins[features].take(rows, axis=1)
    at = place[rows]
    for level in range(depth + 1):
        first, width = 2**level - 1, 2**level
        total[first : first + width] = np.bincount(at, own, width)
        count[first : first + width] = np.bincount(at, minlength=width)
        if level == depth or not at.size:
            break
        sums, sizes = total[first : first + width, None], count[first : first + width, None]
        best, base = np.zeros(width), at * BINS
        for f, code in zip(features, codes, strict=True):
            key = base + code
            left = np.bincount(key, own, width * BINS).reshape(width, BINS).cumsum(axis=1)
            held = np.bincount(key, minlength=width * BINS).reshape(width, BINS).cumsum(axis=1)
            gain = left**2 / (held + 1) + (sums - left) ** 2 / (sizes - held + 1) - sums**2 / (sizes + 1)
            gain[(held == 0) | (held == sizes)] = 0
            top = gain.argmax(axis=1)
            gained = gain[np.arange(width), top]
            better = gained > best + 1e-9
            best[better] = gained[better]
            feature[first : first + width][better] = f
            cut[first : first + width][better] = top[better]
        inner = np.flatnonzero((feature.take(place) >= 0) & (place >= first))
        node = place.take(inner)
        place[inner] = 2 * node + 1 + (flat.take(feature.take(node) * residual.size + inner) > cut.take(node))
        # Rows in leaves take no further part.
        at = place.take(rows) - (first + width)
        if at.min() < 0:
            live = np.flatnonzero(at >= 0)
            rows, at, own, codes = rows.take(live), at.take(live), own.take(live), codes.take(live, axis=1)
    return feature, cut, total / (count + 1), place


def fit_trees(x: np.ndarray, y: np.ndarray, start: np.ndarray, params: BoostingParams, seed: Sequence[int]) -> pd.DataFrame:
    """Nodes of boosted squared-error trees whose sum, added to ``start``, approaches ``y``."""
    rng = np.random.default_rng([params.seed, *seed])
    cuts = [_cuts(x[:, f]) for f in range(x.shape[1])]
    bins = np.stack([np.searchsorted(own, x[:, f]) for f, own in enumerate(cuts)])
    now = start.astype(float)
    used = max(1, round(params.colsample * x.shape[1]))
    frames = []
    for tree in range(params.n_estimators):
        rows = np.flatnonzero(rng.random(len(y)) < params.subsample)
        features = np.sort(rng.choice(x.shape[1], used, replace=False))
        feature, cut, value, place = _grow(bins, y - now, rows, features, params.max_depth)
        now += params.learning_rate * value[place]
        node = np.flatnonzero(np.isin(np.arange(feature.size), place) | (feature >= 0))
        frames.append((np.full(node.size, tree), node, feature[node], cut[node], params.learning_rate * value[node]))
    tree, node, feature, cut, value = (np.concatenate(own) for own in zip(*frames, strict=True))
    inner = feature >= 0
    return pd.DataFrame(
        {
            "tree": tree,
            "node": node,
            "feature": feature,
            "threshold": [float(cuts[f][c]) if f >= 0 else 0.0 for f, c in zip(feature, cut, strict=True)],
            "left": np.where(inner, 2 * node + 1, -1),
            "right": np.where(inner, 2 * node + 2, -1),
            "value": value,
            "depth": np.log2(node + 1).astype(int),
        }
    )


@dataclass(frozen=True)
class AreaBoosting:
    """Boosted trees per block of areas, and each area's mean training value."""

    features: tuple[str, ...]
    blocks: int
    nodes: DataFrame
    levels: DataFrame

    def _prepared(self, rows: DataFrame, features: Sequence[Column], area: Column) -> DataFrame:
        own = rows.withColumns({f"_x{k}": c.cast("double") for k, c in enumerate(features)} | {"_area": area})
        joined = own.join(self.levels.withColumnRenamed("area_id", "_area"), "_area", "left")
        latest = F.col(f"_x{self.features.index('traffic_ma_7')}")
        return joined.withColumn(LEVEL, F.coalesce(LEVEL, latest)).withColumn("_block", block_of(F.col("_area"), self.blocks))

    def predict(self, rows: DataFrame, out: str = "prediction", features: Sequence[Column] | None = None, area: Column | None = None) -> DataFrame:
        """``rows`` with predictions; a row with a null feature gets none."""
        ensure_importable(rows.sparkSession)
        names = [f"_x{k}" for k in range(len(self.features))] + [LEVEL]
        prepared = self._prepared(rows, features or [F.col(f) for f in self.features], area if area is not None else F.col("area_id"))
        columns = rows.columns

        def scored(own: pd.DataFrame, nodes: pd.DataFrame) -> pd.DataFrame:
            x = own[names].to_numpy(float, na_value=np.nan)
            known = ~np.isnan(x).any(axis=1)
            values = np.full(len(own), np.nan)
            if known.any():
                values[known] = x[known, -1]
                if len(nodes):
                    values[known] += NodeArrays.from_frame(nodes.drop(columns="block")).weighted_sum(x[known])
            return own[columns].assign(**{out: pd.array(values, dtype="Float64")})

        schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema if f.name != out)
        columns = [c for c in columns if c != out]
        return prepared.groupBy("_block").cogroup(self.nodes.groupBy("block")).applyInPandas(scored, f"{schema}, `{out}` double")

    def save(self, path: str) -> None:
        self.nodes.write.parquet(f"{path}/nodes")
        self.levels.write.parquet(f"{path}/levels")
        self.nodes.sparkSession.createDataFrame([(list(self.features), self.blocks)], "features array<string>, blocks int").write.parquet(f"{path}/params")


def load_boosting(spark, path: str) -> AreaBoosting:
    params = spark.read.parquet(f"{path}/params").first()
    return AreaBoosting(tuple(params["features"]), params["blocks"], spark.read.parquet(f"{path}/nodes"), spark.read.parquet(f"{path}/levels"))


def block_of(area: Column, blocks: int) -> Column:
    return F.pmod(F.xxhash64(area), F.lit(blocks)).cast("int")


def fit_boosting(train: DataFrame, features: Sequence[str], target: str, params: BoostingParams = BoostingParams(), block_rows: int = BLOCK_ROWS) -> AreaBoosting:
    """Fit on the rows of all areas; ``features`` must hold ``traffic_ma_7``. Rows lacking a value are left out.

    Trees are grown each time that the nodes are read: save the model and load it to use it more than once.
    """
    ensure_importable(train.sparkSession)
    rows = train.select("area_id", "measure_date", *features, target).na.drop()
    levels = stored(rows.groupBy("area_id").agg(F.avg(F.col(target).cast("double")).alias(LEVEL)))
    blocks = max(1, -(-rows.count() // block_rows))
    names = [*features, LEVEL]

    def fitted(own: pd.DataFrame) -> pd.DataFrame:
        # The same rows in the same order give the same trees.
        own = own.sort_values(["area_id", "measure_date"])
        block = int(own["_block"].iloc[0])
        nodes = fit_trees(own[names].to_numpy(float), own[target].to_numpy(float), own[LEVEL].to_numpy(float), params, [block])
        return nodes.assign(block=block)

    dealt = rows.join(levels, "area_id").withColumn("_block", block_of(F.col("area_id"), blocks))
    # Growing trees takes long for the size of its rows, so blocks are not put together by size.
    nodes = dealt.repartition(blocks, "_block").groupBy("_block").applyInPandas(fitted, f"{NODE_SCHEMA}, block int")
    return AreaBoosting(tuple(features), blocks, nodes, levels)


@dataclass(frozen=True)
class AreaForest:
    """One isolation forest, and for each area the score below which its rows are abnormal."""

    forest: IsolationForestModel
    offsets: DataFrame

    def score(self, rows: DataFrame, out: str = "score", features: Sequence[Column] | None = None, area: Column | None = None) -> DataFrame:
        """``rows`` with scores, negative where abnormal; null in areas without training rows."""
        own = features or [F.col(f) for f in self.forest.features]
        return self.shifted(rows.withColumn("_raw", self.forest.raw_score_column(rows.sparkSession, own)), "_raw", out, area).drop("_raw")

    def shifted(self, rows: DataFrame, raw: str = "raw", out: str = "score", area: Column | None = None) -> DataFrame:
        """``rows`` with scores from the forest's ``raw`` ones, as in ``score``."""
        joined = rows.withColumn("_area", area if area is not None else F.col("area_id")).join(
            self.offsets.select(F.col("area_id").alias("_area"), F.col("offset").alias("_offset")), "_area", "left"
        )
        return joined.withColumn(out, F.col(raw) - F.col("_offset")).drop("_area", "_offset")

    def save(self, path: str) -> None:
        self.offsets.write.parquet(f"{path}/offsets")


def fit_forest(train: DataFrame, forest: IsolationForestModel) -> AreaForest:
    """Offsets of a grown forest such that its contamination share of each area's rows scores below 0.

    ``train`` holds the area and the forest's ``raw`` score of each training row.
    """
    offsets = train.select("area_id", "raw").na.drop().groupBy("area_id").agg(F.percentile_approx("raw", forest.contamination, EXACT_ROWS).alias("offset"))
    return AreaForest(with_offset(forest, train), stored(offsets))
