"""Versioned model registry kept as tables beside the data.

The registry is a small metadata table (one row per model version: comment, ordered
feature signature, output name, metrics, artefact folder, training fingerprint) plus
an append-only log of set-default events. Artefacts are MLlib model folders or
Parquet node tables. Names and versions compare case-insensitively and are stored in
upper case. Registering a name first removes every version of that name.

Scoring by registry entry checks the signature, loads the artefact and scores a
DataFrame; ``register_sql_function`` exposes a version to SQL as a function taking the
features by position and returning a struct with ``output_feature_0``.
"""

from __future__ import annotations

import dataclasses
import datetime as dt
import time
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellscope.models import boosting, by_area
from cellscope.models.iforest import IsolationForestModel, average_path_length, predict_from_score
from cellscope.sources.store import read_latest, replace_table
from cellscope.session import ensure_importable
from cellscope.sources.tables import read_if_present

OUTPUT = "OUTPUT_FEATURE_0"
KIND_FOREST = "isolation_forest"
KIND_BOOSTED = "boosted_trees"
KIND_AREA_FOREST = "area_isolation_forest"
KIND_AREA_BOOSTED = "area_boosted_trees"
#: Models that score a row by its area; the area id is the first of their features.
AREA_KINDS = (KIND_AREA_FOREST, KIND_AREA_BOOSTED)

META_SCHEMA = T.StructType(
    [
        T.StructField("model_name", T.StringType()),
        T.StructField("version", T.StringType()),
        T.StructField("comment", T.StringType()),
        T.StructField("features", T.ArrayType(T.StringType())),
        T.StructField("output", T.StringType()),
        T.StructField("metrics", T.MapType(T.StringType(), T.DoubleType())),
        T.StructField("kind", T.StringType()),
        T.StructField("artefact", T.StringType()),
        T.StructField("fingerprint", T.StringType()),
        T.StructField("registered_at", T.TimestampType()),
    ]
)


class ModelNotFound(KeyError):
    pass


# Loaded model objects by (application, artefact folder). A folder is written once per
# registration and never modified, so a cached object can never be stale.
_LOADED: dict[tuple, object] = {}


@dataclass(frozen=True)
class ModelVersion:
    model_name: str
    version: str
    comment: str
    features: tuple[str, ...]
    output: str
    metrics: Mapping[str, float]
    kind: str
    artefact: str
    fingerprint: str


def training_fingerprint(df: DataFrame, columns: Sequence[str], params: str) -> str:
    """Row count plus an order-independent checksum of the training rows and the parameters."""
    row = df.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.crc32(F.concat_ws("|", *[F.col(c).cast("string") for c in columns]))).alias("s"),
    ).collect()[0]
    return f"{row['n']}:{row['s']}:{params}"


class ModelRegistry:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.meta_root = f"{self.root}/meta"
        self.defaults_path = f"{self.root}/defaults"

    # -- metadata -------------------------------------------------------------
    def table(self) -> DataFrame:
        current = read_latest(self.spark, self.meta_root)
        if current is None:
            return self.spark.createDataFrame([], META_SCHEMA)
        return current

    def _rows(self) -> list[ModelVersion]:
        # The registry holds one row per model version: a small, bounded table.
        return [
            ModelVersion(r["model_name"], r["version"], r["comment"], tuple(r["features"]), r["output"],
                         dict(r["metrics"] or {}), r["kind"], r["artefact"], r["fingerprint"])
            for r in self.table().collect()
        ]

    def get(self, name: str, version: str | None = None) -> ModelVersion:
        name_u = name.upper()
        rows = [r for r in self._rows() if r.model_name == name_u]
        if version is None:
            version = self.default_version(name)
        rows = [r for r in rows if r.version == version.upper()]
        if not rows:
            raise ModelNotFound(f"model {name} version {version} is not registered")
        return rows[0]

    def find(self, name: str, version: str) -> ModelVersion | None:
        try:
            return self.get(name, version)
        except ModelNotFound:
            return None

    def delete_model(self, name: str) -> None:
        """Remove every version of ``name``; a name that is not registered is ignored."""
        current = self.table()
        kept = current.filter(F.upper("model_name") != F.lit(name.upper()))
        if current.count() != kept.count():
            replace_table(kept, self.meta_root)

    def register(
        self,
        name: str,
        version: str,
        kind: str,
        save_artefact,
        features: Sequence[str],
        comment: str,
        metrics: Mapping[str, float],
        fingerprint: str = "",
        replace: bool = True,
    ) -> ModelVersion:
        """Store a model version.

        With ``replace`` (the default) every version of a same-named model is removed
        first; otherwise the version is added beside the others (replacing only the same
        version).
        """
        name_u, version_u = name.upper(), version.upper()
        artefact = f"{self.root}/artefacts/{name_u}/{version_u}/{int(time.time() * 1000)}"
        save_artefact(artefact)
        entry = ModelVersion(name_u, version_u, comment, tuple(f.upper() for f in features), OUTPUT,
                             {k: float(v) for k, v in metrics.items()}, kind, artefact, fingerprint)
        current = self.table()
        same = F.col("model_name") == F.lit(name_u)
        if not replace:
            same = same & (F.col("version") == F.lit(version_u))
        kept = current.filter(~same)
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        new_row = self.spark.createDataFrame(
            [(name_u, version_u, comment, list(entry.features), OUTPUT, dict(entry.metrics), kind, artefact,
              fingerprint, now)],
            META_SCHEMA,
        )
        replace_table(kept.unionByName(new_row), self.meta_root)
        return entry

    def update_metrics(self, entry: ModelVersion, metrics: Mapping[str, float], fingerprint: str) -> ModelVersion:
        """Replace the metrics of a version whose model stays as it is."""
        own = (F.col("model_name") == entry.model_name) & (F.col("version") == entry.version)
        stored = F.create_map(*[F.lit(v) for pair in metrics.items() for v in pair]).cast("map<string,double>")
        changed = {"metrics": F.when(own, stored).otherwise(F.col("metrics")), "fingerprint": F.when(own, F.lit(fingerprint)).otherwise(F.col("fingerprint"))}
        replace_table(self.table().withColumns(changed), self.meta_root)
        return dataclasses.replace(entry, metrics=dict(metrics), fingerprint=fingerprint)

    # -- defaults -------------------------------------------------------------
    def set_default(self, name: str, version: str, at: dt.datetime | None = None) -> None:
        at = at or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        self.spark.createDataFrame(
            [(name.upper(), version.upper(), at)], "model_name string, version string, set_at timestamp"
        ).write.mode("append").parquet(self.defaults_path)

    def default_events(self) -> DataFrame:
        schema = "model_name string, version string, set_at timestamp"
        events = read_if_present(self.spark, self.defaults_path, schema)
        return events if events is not None else self.spark.createDataFrame([], schema)

    def default_version(self, name: str) -> str:
        """Version of the latest set-default event whose version still exists, else the first registered version."""
        name_u = name.upper()
        existing = self.table().select("model_name", "version").distinct()
        latest = (
            self.default_events().filter(F.col("model_name") == name_u)
            .join(existing, ["model_name", "version"], "left_semi")
            .agg(F.max_by("version", "set_at").alias("v")).collect()[0]["v"]
        )
        if latest:
            return latest
        versions = (
            self.table().filter(F.col("model_name") == name_u).orderBy("registered_at", "version").select("version")
            .limit(1).collect()
        )
        if not versions:
            raise ModelNotFound(f"model {name} is not registered")
        return versions[0]["version"]

    # -- artefacts and scoring ------------------------------------------------
    def load(self, entry: ModelVersion):
        """The model object of a version; artefact folders never change, so loads are memoised."""
        key = (self.spark.sparkContext.applicationId, entry.artefact)
        if key not in _LOADED:
            _LOADED[key] = self._load(entry)
        return _LOADED[key]

    def _load(self, entry: ModelVersion):
        if entry.kind == KIND_BOOSTED:
            return GBTRegressionModel.load(entry.artefact)
        if entry.kind == KIND_AREA_BOOSTED:
            return by_area.load_boosting(self.spark, entry.artefact)
        nodes = self.spark.read.parquet(f"{entry.artefact}/nodes").toPandas()  # bounded by the model size
        params = self.spark.read.parquet(f"{entry.artefact}/params").collect()[0]
        forest = IsolationForestModel(tuple(params["features"]), nodes, int(params["sample_size"]),
                                      float(params["offset"]), float(params["contamination"]))
        if entry.kind == KIND_AREA_FOREST:
            return by_area.AreaForest(forest, self.spark.read.parquet(f"{entry.artefact}/offsets"))
        return forest

    def run(self, df: DataFrame, name: str, version: str | None = None) -> DataFrame:
        """Score ``df`` with a registered version; feature columns match by name, any order or case."""
        entry = self.get(name, version)
        by_lower = {c.lower(): c for c in df.columns}
        missing = [f for f in entry.features if f.lower() not in by_lower]
        if missing:
            raise ValueError(f"input lacks feature columns {missing} of {entry.model_name} {entry.version}")
        cols = [F.col(by_lower[f.lower()]) for f in entry.features]
        model = self.load(entry)
        out = entry.output.lower()
        if entry.kind == KIND_AREA_BOOSTED:
            return model.predict(df, out, cols[1:], cols[0])
        if entry.kind == KIND_AREA_FOREST:
            return model.score(df, out, cols[1:], cols[0]).withColumn(out, predict_from_score(F.col(out)))
        if entry.kind == KIND_BOOSTED:
            tmp = df.withColumns({f"__x{i}": c for i, c in enumerate(cols)})
            names = [f"__x{i}" for i in range(len(cols))]
            scored = boosting.predict(model, tmp, names, out).drop(*names)
            return scored.withColumn(out, F.col(out).cast("double"))
        score = model.score_column(df.sparkSession, cols)
        return df.withColumn(out, predict_from_score(score))

    def sql_column(self, name: str, version: str | None = None) -> tuple[ModelVersion, callable]:
        """A vectorised UDF taking the features by position and returning ``struct<output_feature_0>``."""
        entry = self.get(name, version)
        if entry.kind in AREA_KINDS:
            raise ValueError(f"{entry.model_name} scores by area; use run")
        ensure_importable(self.spark)
        if entry.kind == KIND_BOOSTED:
            key = (self.spark.sparkContext.applicationId, entry.artefact, "nodes")
            if key not in _LOADED:
                _LOADED[key] = boosting.export_nodes(self.spark, entry.artefact)
            arrays = self.spark.sparkContext.broadcast(_LOADED[key])
            out_type = T.DoubleType()

            def evaluate(x: np.ndarray) -> np.ndarray:
                return arrays.value.weighted_sum(x)
        else:
            model = self.load(entry)
            arrays = self.spark.sparkContext.broadcast(model.arrays())
            norm = float(average_path_length(np.array([model.sample_size]))[0])
            offset = model.offset
            out_type = T.IntegerType()

            def evaluate(x: np.ndarray) -> np.ndarray:
                score = -np.power(2.0, -arrays.value.mean(x) / norm) - offset
                return np.where(score < 0, -1, 1)

        field = entry.output.lower()
        ret = T.StructType([T.StructField(field, out_type)])

        @F.pandas_udf(ret)
        def predict(*series: pd.Series) -> pd.DataFrame:
            x = np.column_stack([s.to_numpy(dtype=float, na_value=np.nan) for s in series])
            ok = ~np.isnan(x).any(axis=1)
            values = pd.Series([None] * len(x), dtype="object")
            if ok.any():
                res = evaluate(x[ok])
                values[ok] = [int(v) if out_type == T.IntegerType() else float(v) for v in res]
            return pd.DataFrame({field: values})

        return entry, predict

    def register_sql_function(self, name: str, version: str | None = None) -> str:
        """Register ``<NAME>_<VERSION>_PREDICT`` for SQL; returns the function name."""
        entry, fn = self.sql_column(name, version)
        fname = f"{entry.model_name}_{entry.version}_PREDICT"
        self.spark.udf.register(fname, fn)
        return fname


def save_forest(spark: SparkSession, model: IsolationForestModel):
    def save(path: str) -> None:
        spark.createDataFrame(model.nodes).write.mode("overwrite").parquet(f"{path}/nodes")
        spark.createDataFrame(
            [(list(model.features), model.sample_size, model.offset, model.contamination)],
            "features array<string>, sample_size int, offset double, contamination double",
        ).write.mode("overwrite").parquet(f"{path}/params")

    return save


def save_area_forest(spark: SparkSession, model: by_area.AreaForest):
    def save(path: str) -> None:
        save_forest(spark, model.forest)(path)
        model.save(path)

    return save


def save_boosted(model: GBTRegressionModel):
    def save(path: str) -> None:
        model.write().overwrite().save(path)

    return save


def metrics_rows(registry_table: DataFrame) -> DataFrame:
    """One row per (model, version, metric); a version without metrics gives one null row."""
    return registry_table.select(
        "model_name", "version", F.explode_outer("metrics").alias("metric_name", "metric_value")
    )

