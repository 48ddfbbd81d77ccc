"""Model jobs: fitting, registering, scoring and evaluating the two national models.

Both models train on the complete national days before the cutoff. A fitted model is
registered with a fingerprint of its training rows and parameters; later jobs reuse
the registered version when the fingerprint still matches and refit otherwise, so a
model is fitted once per data version rather than once per question.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellscope.jobs import daily as JD
from cellscope.jobs.features import DEFAULT_AS_OF
from cellscope.models import boosting, iforest
from cellscope.models import registry as R
from cellscope.models.evaluation import regression_metrics as error_metrics
from cellscope.operators import features as FT
from cellscope.plans.ranking import top_k
from cellscope.sources.tables import workspace

ANOMALY_MODEL = "NQ_ISOLATION_FOREST"
TRAFFIC_MODEL = "NQ_TRAFFIC_XGBOOST"
VERSION = "V1"
#: The version that a promotion trains on newer days.
RETRAINED = "V2"

ANOMALY_FEATURES = [
    "call_drop_rate", "avg_download_mbps", "avg_latency_ms", "packet_loss_rate", "precipitation_mm", "wind_speed_kmh",
]
TRAFFIC_FEATURES = [
    "traffic_lag_1", "traffic_lag_3", "traffic_lag_7", "traffic_ma_7", "day_of_week", "month",
    "avg_temperature_c", "precipitation_mm", "wind_speed_kmh",
]
TARGET = "total_traffic_gb"
FOREST_PARAMS = dict(n_estimators=200, max_samples=256, contamination=0.05, max_features=0.8, seed=42)
BOOSTING = boosting.BoostingParams()
LABELS = {-1: "異常", 1: "正常"}  # anomalous, normal


def registry(spark: SparkSession, folder: str) -> R.ModelRegistry:
    return R.ModelRegistry(spark, workspace(spark, folder, "registry"))


def national(spark: SparkSession, folder: str) -> DataFrame:
    """The national daily series, materialised once per job with a reliable checkpoint.

    It is one row per day, and every model step (split, fingerprint, fit, scoring)
    reads it, so it is computed from the raw tables once instead of once per step.
    """
    workspace(spark, folder)  # makes sure the checkpoint folder is set
    return JD.national(spark, folder).checkpoint(eager=True)


def _split(spark: SparkSession, folder: str, nat: DataFrame | None = None) -> DataFrame:
    return FT.split_train_test(nat if nat is not None else national(spark, folder))


TESTED = " tested on "


def trained_on(entry: R.ModelVersion | None) -> str | None:
    """Fingerprint of the training rows of a registered model."""
    return entry and entry.fingerprint.partition(TESTED)[0]


def test_errors(scored: DataFrame, actual: str = TARGET, predicted: str = "predicted_gb") -> dict[str, float]:
    """Mean absolute and root mean squared error, as registered with a model; without test rows there are none."""
    found = error_metrics(scored, actual, predicted).first()
    return {f"test_{name}": found[name] for name in ("mae", "rmse") if found[name] is not None}


def with_current_errors(reg: R.ModelRegistry, entry: R.ModelVersion, tested: str, errors: Callable[[], dict[str, float]]) -> R.ModelVersion:
    """The version with errors on the present test rows, which are worked out again only if these changed."""
    if entry.fingerprint.partition(TESTED)[2] == tested:
        return entry
    return reg.update_metrics(entry, errors(), f"{trained_on(entry)}{TESTED}{tested}")


# -- anomaly model -----------------------------------------------------------------
def _fit_anomaly(spark: SparkSession, folder: str, fingerprint: str, nat: DataFrame) -> R.ModelVersion:
    train = _split(spark, folder, nat).filter(F.col("split") == "train")
    model = iforest.fit(train, ANOMALY_FEATURES, key="measure_date", **FOREST_PARAMS)
    flagged = model.score(train).filter(F.col("prediction") == -1).count()
    reg = registry(spark, folder)
    return reg.register(
        ANOMALY_MODEL, VERSION, R.KIND_FOREST, R.save_forest(spark, model), ANOMALY_FEATURES,
        "Isolation forest over daily drop rate, speed, latency, loss, rain and wind",
        {"train_anomaly_count": float(flagged)}, fingerprint,
    )


def anomaly_model(
    spark: SparkSession, folder: str, refit: bool = False, nat: DataFrame | None = None
) -> tuple[R.ModelRegistry, R.ModelVersion]:
    nat = nat if nat is not None else national(spark, folder)
    reg = registry(spark, folder)
    train = _split(spark, folder, nat).filter(F.col("split") == "train")
    fp = R.training_fingerprint(train, ["measure_date", *ANOMALY_FEATURES], str(sorted(FOREST_PARAMS.items())))
    entry = reg.find(ANOMALY_MODEL, VERSION)
    if refit or entry is None or entry.fingerprint != fp:
        entry = _fit_anomaly(spark, folder, fp, nat)
    return reg, entry


def _score(spark: SparkSession, folder: str, rows: DataFrame, nat: DataFrame) -> DataFrame:
    reg, entry = anomaly_model(spark, folder, nat=nat)
    model = reg.load(entry)
    return model.score(rows)


def train_anomaly_model(spark: SparkSession, folder: str) -> DataFrame:
    """Fit (or reuse the matching registered fit) and score the training days."""
    nat = national(spark, folder)
    train = _split(spark, folder, nat).filter(F.col("split") == "train")
    return _score(spark, folder, train, nat).select("measure_date", "score", "prediction")


def score_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    nat = national(spark, folder)
    test = _split(spark, folder, nat).filter(F.col("split") == "test")
    scored = _score(spark, folder, test, nat)
    return scored.select("measure_date", *ANOMALY_FEATURES, "score", "prediction",
                         (F.col("prediction") == -1).alias("is_anomaly"))


def anomaly_summary(spark: SparkSession, folder: str) -> DataFrame:
    s = score_anomalies(spark, folder)
    flag = F.col("is_anomaly")
    return s.agg(
        F.count(F.lit(1)).cast("bigint").alias("days"),
        F.count_if(flag).cast("bigint").alias("anomaly_days"),
        F.try_divide(F.count_if(flag).cast("double"), F.count(F.lit(1)).cast("double")).alias("anomaly_ratio"),
        F.avg(F.when(flag, F.col("call_drop_rate"))).alias("anomaly_drop_mean"),
        F.max(F.when(flag, F.col("call_drop_rate"))).alias("anomaly_drop_max"),
        F.avg(F.when(~flag, F.col("call_drop_rate"))).alias("normal_drop_mean"),
    )


def top_anomalies(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    flagged = score_anomalies(spark, folder).filter(F.col("is_anomaly"))
    ranked = top_k(flagged, [F.asc("score"), F.asc("measure_date")], k)
    return ranked.select("rank", "measure_date", "score", "call_drop_rate", "precipitation_mm", "wind_speed_kmh")


# -- traffic model -----------------------------------------------------------------
def traffic_model(spark: SparkSession, folder: str, refit: bool = False, nat: DataFrame | None = None):
    nat = nat if nat is not None else national(spark, folder)
    reg = registry(spark, folder)
    feats = FT.traffic_features(nat)
    train = feats.filter(F.col("split") == "train")
    test = feats.filter(F.col("split") == "test")
    columns = ["measure_date", *TRAFFIC_FEATURES, TARGET]
    fp = R.training_fingerprint(train, columns, BOOSTING.describe())
    entry = reg.find(TRAFFIC_MODEL, VERSION)
    if refit or trained_on(entry) != fp:
        entry = reg.register(
            TRAFFIC_MODEL, VERSION, R.KIND_BOOSTED, R.save_boosted(boosting.fit(train, TRAFFIC_FEATURES, TARGET, BOOSTING)),
            TRAFFIC_FEATURES, "Boosted regression trees for national daily traffic (GB)", {}, fp,
        )
    entry = with_current_errors(
        reg, entry, R.training_fingerprint(test, columns, ""),
        lambda: test_errors(boosting.predict(reg.load(entry), test, TRAFFIC_FEATURES, "predicted_gb")),
    )
    return reg, entry, feats


def train_traffic_model(spark: SparkSession, folder: str) -> DataFrame:
    reg, entry, feats = traffic_model(spark, folder)
    test = feats.filter(F.col("split") == "test")
    scored = boosting.predict(reg.load(entry), test, TRAFFIC_FEATURES, "predicted_gb")
    return scored.select("measure_date", F.col(TARGET).alias("actual_gb"), "predicted_gb")


def traffic_test_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return error_metrics(train_traffic_model(spark, folder), "actual_gb", "predicted_gb")


def feature_importance(spark: SparkSession, folder: str) -> DataFrame:
    reg, entry, _ = traffic_model(spark, folder)
    return boosting.feature_importance(reg.load(entry), TRAFFIC_FEATURES, spark)


def validation_curve(spark: SparkSession, folder: str) -> DataFrame:
    reg, entry, feats = traffic_model(spark, folder)
    test = feats.filter(F.col("split") == "test")
    return boosting.validation_curve(reg.load(entry), test, TRAFFIC_FEATURES, TARGET)


# -- registry ----------------------------------------------------------------------
def register_model(spark: SparkSession, folder: str) -> DataFrame:
    nat = national(spark, folder)
    anomaly_model(spark, folder, nat=nat)
    reg, _, _ = traffic_model(spark, folder, nat=nat)
    return reg.table().select("model_name", "version", "comment", "features", "output", "metrics")


def list_models(spark: SparkSession, folder: str) -> DataFrame:
    register_model(spark, folder)
    return R.metrics_rows(registry(spark, folder).table())


def run_model(spark: SparkSession, folder: str) -> DataFrame:
    """Traffic test days scored through the registry by name and version."""
    reg, entry, feats = traffic_model(spark, folder)
    test = feats.filter(F.col("split") == "test")
    return reg.run(test, TRAFFIC_MODEL.lower(), "v1").select("measure_date", "output_feature_0")


def sql_predict(spark: SparkSession, folder: str) -> DataFrame:
    """Traffic test days scored inside SQL with the features passed by position."""
    reg, entry, feats = traffic_model(spark, folder)
    fname = reg.register_sql_function(TRAFFIC_MODEL, VERSION)
    view = f"traffic_test_{abs(hash(folder)) % 10**8}"
    feats.filter(F.col("split") == "test").createOrReplaceTempView(view)
    args = ", ".join(f.upper() for f in TRAFFIC_FEATURES)
    return spark.sql(
        f"SELECT measure_date, CAST({fname}({args}).output_feature_0 AS DOUBLE) AS output_feature_0 FROM {view}"
    )


def default_version(spark: SparkSession, folder: str) -> DataFrame:
    """Traffic test days scored by whichever version is the model's current default."""
    reg, entry, feats = traffic_model(spark, folder)
    version = reg.default_version(TRAFFIC_MODEL)
    test = feats.filter(F.col("split") == "test")
    return reg.run(test, TRAFFIC_MODEL, version).select(
        "measure_date", F.lit(version).alias("version"), "output_feature_0"
    )


def promote_traffic_model(spark: SparkSession, folder: str, cutoff: dt.date = dt.date(2026, 1, 1)) -> DataFrame:
    """Both versions of the traffic model on days that neither has seen; the better one becomes the default.

    The second version learns from all days before ``cutoff``. A version is only trained, and
    the default only switched, when that changes something.
    """
    reg, first, feats = traffic_model(spark, folder)
    older, unseen = feats.where(F.col("measure_date") < F.lit(cutoff)), feats.where(F.col("measure_date") >= F.lit(cutoff))
    columns = ["measure_date", *TRAFFIC_FEATURES, TARGET]
    fp = R.training_fingerprint(older, columns, BOOSTING.describe())
    second = reg.find(TRAFFIC_MODEL, RETRAINED)
    if trained_on(second) != fp:
        second = reg.register(
            TRAFFIC_MODEL, RETRAINED, R.KIND_BOOSTED, R.save_boosted(boosting.fit(older, TRAFFIC_FEATURES, TARGET, BOOSTING)), TRAFFIC_FEATURES,
            f"Boosted regression trees for national daily traffic (GB), trained on days before {cutoff}", {}, fp, replace=False,
        )

    def errors(entry: R.ModelVersion) -> dict[str, float]:
        return test_errors(boosting.predict(reg.load(entry), unseen, TRAFFIC_FEATURES, "predicted_gb"))

    found = {VERSION: errors(first), RETRAINED: errors(second)}
    with_current_errors(reg, second, R.training_fingerprint(unseen, columns, ""), lambda: found[RETRAINED])
    better = RETRAINED if found[VERSION] and found[RETRAINED]["test_rmse"] < found[VERSION]["test_rmse"] else VERSION
    if reg.default_version(TRAFFIC_MODEL) != better:
        reg.set_default(TRAFFIC_MODEL, better)
    days = {VERSION: feats.where("split = 'train'").count(), RETRAINED: older.count()}
    rows = [(v, days[v], unseen.count(), own.get("test_mae"), own.get("test_rmse"), v == better) for v, own in found.items()]
    return spark.createDataFrame(rows, "version string, train_days bigint, test_days bigint, mae double, rmse double, is_default boolean")


# -- recent windows ----------------------------------------------------------------
def recent_anomalies(spark: SparkSession, folder: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    nat = national(spark, folder)
    rows = FT.trailing_days(nat, as_of, 30)
    reg, _ = anomaly_model(spark, folder, nat=nat)
    scored = reg.run(rows, ANOMALY_MODEL, VERSION).withColumnRenamed("output_feature_0", "prediction")
    label = F.when(F.col("prediction") == -1, F.lit(LABELS[-1])).when(F.col("prediction") == 1, F.lit(LABELS[1]))
    newest = Window.orderBy(F.desc("measure_date"))  # at most 31 daily rows
    return scored.select(
        "measure_date", "call_drop_rate", "precipitation_mm", "wind_speed_kmh", "prediction",
        label.alias("anomaly_label"), F.row_number().over(newest).cast("int").alias("position"),
    )


def recent_anomaly_summary(spark: SparkSession, folder: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    nat = national(spark, folder)
    rows = FT.trailing_days(nat, as_of, 30).na.drop(subset=ANOMALY_FEATURES)
    reg, _ = anomaly_model(spark, folder, nat=nat)
    scored = reg.run(rows, ANOMALY_MODEL, VERSION)
    flag = F.col("output_feature_0") == -1
    return scored.agg(
        F.count(F.lit(1)).cast("bigint").alias("days"),
        F.count_if(flag).cast("bigint").alias("anomaly_days"),
        F.try_divide(F.count_if(flag).cast("double"), F.count(F.lit(1)).cast("double")).alias("anomaly_ratio"),
    )


def recent_forecast(spark: SparkSession, folder: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    nat = national(spark, folder)
    rows = FT.recent_features(nat, as_of)
    reg, _, _ = traffic_model(spark, folder, nat=nat)
    scored = reg.run(rows, TRAFFIC_MODEL, VERSION)
    newest = Window.orderBy(F.desc("measure_date"))  # at most 31 daily rows
    return scored.select(
        "measure_date",
        F.col(TARGET).alias("actual_gb"),
        F.col("output_feature_0").alias("predicted_gb"),
        F.abs(F.col(TARGET) - F.col("output_feature_0")).alias("error_gb"),
        F.row_number().over(newest).cast("int").alias("position"),
    )


def regression_metrics(spark: SparkSession, folder: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return error_metrics(recent_forecast(spark, folder, as_of), "actual_gb", "predicted_gb")


def with_sql_prediction(reg: R.ModelRegistry, rows: DataFrame, model: str, features: Sequence[str], kind: str) -> DataFrame:
    """``rows`` with ``output``, computed by calling the model's SQL function in a SQL expression."""
    call = f"{reg.register_sql_function(model, VERSION)}({', '.join(features)}).output_feature_0"
    return rows.withColumn("output", F.expr(call).cast(kind))


def recent_forecast_sql(spark: SparkSession, folder: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """The recent forecast, scored through the SQL model function."""
    nat = national(spark, folder)
    reg, _, _ = traffic_model(spark, folder, nat=nat)
    scored = with_sql_prediction(reg, FT.recent_features(nat, as_of), TRAFFIC_MODEL, TRAFFIC_FEATURES, "double")
    newest = Window.orderBy(F.desc("measure_date"))  # at most 31 daily rows
    return scored.select(
        "measure_date",
        F.col(TARGET).alias("actual_gb"),
        F.col("output").alias("predicted_gb"),
        F.abs(F.col(TARGET) - F.col("output")).alias("error_gb"),
        F.row_number().over(newest).cast("int").alias("position"),
    )


def recent_anomalies_sql(spark: SparkSession, folder: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """The recent anomaly flags, scored through the SQL model function."""
    nat = national(spark, folder)
    reg, _ = anomaly_model(spark, folder, nat=nat)
    scored = with_sql_prediction(reg, FT.trailing_days(nat, as_of, 30), ANOMALY_MODEL, ANOMALY_FEATURES, "int")
    newest = Window.orderBy(F.desc("measure_date"))  # at most 31 daily rows
    return scored.select(
        "measure_date", "call_drop_rate", "precipitation_mm", "wind_speed_kmh", F.col("output").alias("prediction"),
        F.when(F.col("output") == -1, LABELS[-1]).when(F.col("output") == 1, LABELS[1]).alias("anomaly_label"),
        F.row_number().over(newest).cast("int").alias("position"),
    )


def errors_vs_anomalies(spark: SparkSession, folder: str, error_threshold_quantile: float = 0.9) -> DataFrame:
    """The test days with the largest forecast errors beside the anomaly model's score and flag.

    A day is kept when its absolute error is at or above the given quantile of test
    errors. ``position`` counts from the largest error.
    """
    forecast = train_traffic_model(spark, folder).withColumn(
        "error_gb", F.abs(F.col("actual_gb") - F.col("predicted_gb"))
    )
    anomalies = score_anomalies(spark, folder).select("measure_date", "score", "is_anomaly")
    cut = forecast.agg(F.percentile_approx("error_gb", error_threshold_quantile, 100000).alias("_q"))
    joined = (
        forecast.join(anomalies, "measure_date", "left")
        .withColumn("_k", F.lit(1))
        .join(F.broadcast(cut.withColumn("_k", F.lit(1))), "_k")  # one-row threshold
    )
    largest = Window.orderBy(F.desc("error_gb"), "measure_date")  # one row per test day
    return joined.where(F.col("error_gb") >= F.col("_q")).select(
        "measure_date", "actual_gb", "predicted_gb", "error_gb", "score", "is_anomaly",
        F.row_number().over(largest).cast("int").alias("position"),
    )
