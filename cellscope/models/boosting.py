"""Boosted regression trees for daily traffic on MLlib.

``GBTRegressor`` fits squared-error trees whose first tree has weight 1 and whose later
trees fit twice the residual, so a boosting learning rate ``eta`` maps to
``stepSize = eta / 2``. Training rows are coalesced into one partition: the daily
series is small, and a single partition makes MLlib's seeded subsampling independent
of how the input was partitioned.

A fitted model can be exported to flat node arrays (from its saved Parquet tree data),
so SQL-callable UDFs evaluate it on executors without the JVM model object.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellscope.models.trees import NodeArrays


@dataclass(frozen=True)
class BoostingParams:
    n_estimators: int = 300
    max_depth: int = 6
    learning_rate: float = 0.05
    subsample: float = 0.8
    colsample: float = 0.8
    seed: int = 42

    def describe(self) -> str:
        return (
            f"trees={self.n_estimators},depth={self.max_depth},eta={self.learning_rate},"
            f"subsample={self.subsample},colsample={self.colsample},seed={self.seed}"
        )


def assemble(df: DataFrame, features: Sequence[str], out: str = "features") -> DataFrame:
    cast = df.withColumns({f"__f_{c}": F.col(c).cast("double") for c in features})
    return VectorAssembler(inputCols=[f"__f_{c}" for c in features], outputCol=out, handleInvalid="keep").transform(
        cast
    ).drop(*[f"__f_{c}" for c in features])


def fit(
    train: DataFrame, features: Sequence[str], target: str, params: BoostingParams = BoostingParams()
) -> GBTRegressionModel:
    rows = assemble(train.select(*features, target), features).select("features", F.col(target).cast("double").alias("label"))
    rows = rows.coalesce(1).cache()
    try:
        model = GBTRegressor(
            featuresCol="features",
            labelCol="label",
            maxIter=params.n_estimators,
            maxDepth=params.max_depth,
            stepSize=params.learning_rate / 2.0,
            subsamplingRate=params.subsample,
            featureSubsetStrategy=str(params.colsample),
            seed=params.seed,
            checkpointInterval=10,
        ).fit(rows)
    finally:
        rows.unpersist()
    return model


def predict(model: GBTRegressionModel, df: DataFrame, features: Sequence[str], out: str = "prediction") -> DataFrame:
    """Append predictions; rows with a null feature get a null prediction."""
    assembled = assemble(df, features, "__features")
    scored = model.setFeaturesCol("__features").setPredictionCol("__pred").transform(assembled)
    any_null = F.lit(False)
    for c in features:
        any_null = any_null | F.col(c).isNull()
    return scored.withColumn(out, F.when(~any_null, F.col("__pred"))).drop("__features", "__pred")


def feature_importance(model: GBTRegressionModel, features: Sequence[str], spark: SparkSession) -> DataFrame:
    """Importances (share of total split gain, summing to 1) with 1-based position, largest first."""
    imp = model.featureImportances.toArray()
    rows = sorted(zip([f.lower() for f in features], map(float, imp)), key=lambda r: (-r[1], r[0]))
    return spark.createDataFrame(
        [(name, value, pos) for pos, (name, value) in enumerate(rows, start=1)],
        "feature string, importance double, position int",
    )


def validation_curve(model: GBTRegressionModel, df: DataFrame, features: Sequence[str], target: str) -> DataFrame:
    """RMSE on ``df`` of the ensemble truncated after each boosting round."""
    # evaluateEachIteration reads the column names stored with the model.
    rows = assemble(df.select(*features, target), features, model.getFeaturesCol()).select(
        model.getFeaturesCol(), F.col(target).cast("double").alias(model.getLabelCol())
    )
    mse = model.evaluateEachIteration(rows, "squared")
    spark = df.sparkSession
    return spark.createDataFrame(
        [(i + 1, float(np.sqrt(v))) for i, v in enumerate(mse)], "iteration int, rmse double"
    )


def export_nodes(spark: SparkSession, model_path: str) -> NodeArrays:
    """Node arrays of a saved MLlib GBT model (tree data and weights are Parquet)."""
    data = spark.read.parquet(f"{model_path}/data").select(
        "treeID",
        F.col("nodeData.id").alias("node"),
        F.col("nodeData.prediction").alias("prediction"),
        F.col("nodeData.leftChild").alias("left"),
        F.col("nodeData.rightChild").alias("right"),
        F.col("nodeData.split.featureIndex").alias("feature"),
        F.col("nodeData.split.leftCategoriesOrThreshold").alias("thr"),
    )
    nodes = data.toPandas()  # bounded by the model: trees x (2^(depth+1) - 1) nodes
    weights = np.asarray(GBTRegressionModel.load(model_path).treeWeights, dtype=float)
    leaf = nodes["left"] < 0
    frame = pd.DataFrame(
        {
            "tree": nodes["treeID"].astype(int),
            "node": nodes["node"].astype(int),
            "feature": np.where(leaf, -1, nodes["feature"].fillna(-1)).astype(int),
            "threshold": [float(t[0]) if (t is not None and len(t) and not lf) else 0.0 for t, lf in zip(nodes["thr"], leaf)],
            "left": nodes["left"].astype(int),
            "right": nodes["right"].astype(int),
            "value": nodes["prediction"].astype(float),
        }
    )
    frame["depth"] = _depths(frame)
    return NodeArrays.from_frame(frame, weights)


def _depths(frame: pd.DataFrame) -> np.ndarray:
    depth = {}
    for tree, grp in frame.groupby("tree"):
        children = {int(n): (int(l), int(r)) for n, l, r in zip(grp["node"], grp["left"], grp["right"])}
        root = int(grp["node"].min())
        stack = [(root, 0)]
        while stack:
            n, d = stack.pop()
            depth[(tree, n)] = d
            l, r = children[n]
            if l >= 0:
                stack += [(l, d + 1), (r, d + 1)]
    return np.array([depth[(t, n)] for t, n in zip(frame["tree"], frame["node"])])
