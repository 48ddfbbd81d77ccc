"""Scoring of national days as their quality files land.

Deliveries are merged as they arrive, and the national means follow month by month. A late
correction changes its own day and, through lags and the seven-day mean, days after it. So
every new day is stored with a fingerprint of all that its scores depend on, and only days
whose fingerprint changed are scored again. Each anomalous day enters the alert log once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellscope import schemas as S
from cellscope.jobs import daily as JD
from cellscope.jobs import models as JM
from cellscope.jobs.ingest import merged_quality
from cellscope.operators import daily as D
from cellscope.operators import features as FT
from cellscope.operators.monthly_view import MonthlyView
from cellscope.sources.store import read_latest, replace_table
from cellscope.sources.tables import read_if_present, scan_table, workspace

SHOWN = ["measure_date", "call_drop_rate", "total_traffic_gb", "precipitation_mm", "wind_speed_kmh"]
SCORES = ["score", "is_anomaly", "predicted_gb", "error_gb"]
SCORE_TYPES = "score double, is_anomaly boolean, predicted_gb double, error_gb double"
ALERTS_SCHEMA = "measure_date date, score double, alerted_at timestamp"


def alerts(spark: SparkSession, folder: str) -> DataFrame:
    """The alert log: one row per day that was anomalous when it was scored."""
    rows = read_if_present(spark, workspace(spark, folder, "new_days", "alerts"), ALERTS_SCHEMA)
    return rows if rows is not None else spark.createDataFrame([], ALERTS_SCHEMA)


def score_new_days(spark: SparkSession, folder: str) -> DataFrame:
    """Anomaly and traffic scores of every national day that is newer than the loaded history."""
    history = JM.national(spark, folder)
    reg, forest = JM.anomaly_model(spark, folder, nat=history)
    _, trees, _ = JM.traffic_model(spark, folder, nat=history)

    means = MonthlyView(merged_quality(spark, folder), "national_days", D.daily_means)
    means.refresh()
    # One row per day from here on.
    series = D.beside_weather(means.current(), JD.weather(spark, folder)).checkpoint()
    after = scan_table(spark, folder, S.NETWORK_QUALITY).agg(F.max("measure_date")).first()[0]
    features = FT.traffic_features(series).select("measure_date", *FT.FEATURE_COLUMNS)
    days = series.where(F.col("measure_date") > F.lit(after)).join(features, "measure_date", "left")
    used = [F.lit(forest.artefact), F.lit(trees.artefact), *[F.coalesce(F.col(c).cast("string"), F.lit("null")) for c in days.columns]]
    days = days.withColumn("inputs", F.sha2(F.concat_ws("|", *used), 256)).checkpoint()

    root = workspace(spark, folder, "new_days", "scored")
    stored = read_latest(spark, root)
    scored = stored if stored is not None else spark.createDataFrame([], f"inputs string, measure_date date, {SCORE_TYPES}")
    known = days.join(scored.select("measure_date", "inputs", *SCORES), ["measure_date", "inputs"])
    changed = days.join(known.select("measure_date"), "measure_date", "left_anti")
    if stored is None or not changed.isEmpty():
        complete = reg.run(changed.na.drop(subset=S.DAILY_COLUMNS), JM.TRAFFIC_MODEL, JM.VERSION).withColumn("score", reg.load(forest).score_column(spark))
        predicted = F.col("output_feature_0")
        fresh = complete.select(
            "measure_date",
            "score",
            (F.col("score") < 0).alias("is_anomaly"),
            predicted.alias("predicted_gb"),
            F.abs(F.col("total_traffic_gb") - predicted).alias("error_gb"),
        )
        columns = [*SHOWN, *SCORES, "inputs"]
        stored = replace_table(changed.join(fresh, "measure_date", "left").select(columns).unionByName(known.select(columns)), root)

    unknown = stored.where("is_anomaly").join(alerts(spark, folder).select("measure_date"), "measure_date", "left_anti")
    if not unknown.isEmpty():
        unknown.select("measure_date", "score", F.current_timestamp().alias("alerted_at")).write.mode("append").parquet(workspace(spark, folder, "new_days", "alerts"))
    return stored.select(*SHOWN, *SCORES)
