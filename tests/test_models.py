import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from cellscope.models import boosting, iforest
from cellscope.models import registry as R

FEATS = ["f0", "f1", "f2", "f3", "f4", "f5"]


def _cluster(spark, n=300, outliers=4, seed=1):
    rng = np.random.default_rng(seed)
    rows = []
    for i in range(n):
        rows.append((dt.date(2020, 1, 1) + dt.timedelta(days=i), *map(float, rng.normal(0, 1, 6))))
    for j in range(outliers):
        rows.append((dt.date(2019, 1, 1) + dt.timedelta(days=j), *[float(25 + j)] * 6))
    schema = "measure_date date, " + ", ".join(f"{f} double" for f in FEATS)
    return spark.createDataFrame(rows, schema)


def test_isolation_forest_flags_outliers_and_contamination(spark):
    df = _cluster(spark)
    model = iforest.fit(df, FEATS, n_estimators=50, seed=7)
    scored = model.score(df)
    lowest = [r.measure_date for r in scored.orderBy("score").limit(4).collect()]
    assert all(d.year == 2019 for d in lowest)
    flagged = scored.filter(F.col("prediction") == -1).count()
    assert abs(flagged - 0.05 * df.count()) <= 1
    assert scored.filter((F.col("score") < 0) != (F.col("prediction") == -1)).count() == 0
    # Partitioning does not change the model.
    again = iforest.fit(df.repartition(5), FEATS, n_estimators=50, seed=7)
    assert again.offset == model.offset


def _weekly(spark, n=200):
    rows = []
    for i in range(n):
        d = dt.date(2024, 1, 1) + dt.timedelta(days=i)
        rows.append((d, float(d.weekday()), float(i % 3), 100.0 + 20.0 * d.weekday()))
    return spark.createDataFrame(rows, "measure_date date, dow double, other double, y double")


def test_boosting_registry_sql_agree(spark, scratch):
    df = _weekly(spark)
    params = boosting.BoostingParams(n_estimators=15, max_depth=3)
    model = boosting.fit(df, ["dow", "other"], "y", params)
    direct = boosting.predict(model, df, ["dow", "other"], "p")
    mean_y = df.agg(F.avg("y")).collect()[0][0]
    mean_err = df.agg(F.avg(F.abs(F.col("y") - F.lit(mean_y)))).collect()[0][0]
    err = direct.agg(F.avg(F.abs(F.col("y") - F.col("p")))).collect()[0][0]
    assert err < mean_err
    imp = boosting.feature_importance(model, ["dow", "other"], spark).collect()
    assert abs(sum(r.importance for r in imp) - 1.0) < 1e-6

    reg = R.ModelRegistry(spark, f"{scratch}/registry")
    reg.register("m_test", "v1", R.KIND_BOOSTED, R.save_boosted(model), ["dow", "other"], "test", {"mae": err})
    reg.register("M_TEST", "V1", R.KIND_BOOSTED, R.save_boosted(model), ["dow", "other"], "test", {"mae": err})
    assert reg.table().count() == 1  # registering the same name twice leaves one version
    via_run = reg.run(df.select("measure_date", "other", "dow"), "m_test", "V1")
    fname = reg.register_sql_function("m_test", "v1")
    df.createOrReplaceTempView("weekly_rows")
    via_sql = spark.sql(f"SELECT measure_date, {fname}(dow, other).output_feature_0 AS s FROM weekly_rows")
    joined = direct.join(via_run, "measure_date").join(via_sql, "measure_date")
    worst = joined.agg(F.max(F.greatest(F.abs(F.col("p") - F.col("output_feature_0")), F.abs(F.col("p") - F.col("s"))))).collect()[0][0]
    assert worst < 1e-9


def test_default_version_switches(spark, scratch):
    df = _cluster(spark, n=60, outliers=0)
    model = iforest.fit(df, FEATS, n_estimators=10, seed=3)
    reg = R.ModelRegistry(spark, f"{scratch}/registry")
    for v in ("V1", "V2"):
        reg.register("forest", v, R.KIND_FOREST, R.save_forest(spark, model), FEATS, "t", {}, replace=False)
    assert reg.default_version("forest") == "V1"
    reg.set_default("forest", "v2")
    assert reg.default_version("FOREST") == "V2"
    rows = R.metrics_rows(reg.table()).collect()
    assert len(rows) == 2 and all(r.metric_name is None for r in rows)


def _national(spark, days=80):
    rows = []
    for i in range(days):
        d = dt.date(2025, 1, 1) + dt.timedelta(days=i)
        weather = None if i % 17 == 5 else 3.0 + i % 4  # some days lack weather
        rows.append((d, 0.3 + 0.01 * (i % 5), 400.0 + 10 * d.weekday() + i, 150.0 + i % 7, 30.0, 0.4,
                     weather, 1.0 * (i % 3), 12.0))
    cols = ["measure_date", "call_drop_rate", "total_traffic_gb", "avg_download_mbps", "avg_latency_ms",
            "packet_loss_rate", "avg_temperature_c", "precipitation_mm", "wind_speed_kmh"]
    return spark.createDataFrame(rows, ", ".join(f"{c} {'date' if c == 'measure_date' else 'double'}" for c in cols))


def test_sql_function_scoring_equals_dataframe_scoring(spark, scratch):
    from cellscope.jobs.models import ANOMALY_FEATURES, TRAFFIC_FEATURES, with_sql_prediction
    from cellscope.operators import features as FT

    nat = _national(spark)
    as_of = dt.date(2025, 3, 15)
    reg = R.ModelRegistry(spark, f"{scratch}/registry")
    feats = FT.traffic_features(nat)
    gbt = boosting.fit(feats, TRAFFIC_FEATURES, "total_traffic_gb", boosting.BoostingParams(n_estimators=8, max_depth=3))
    reg.register("traffic", "v1", R.KIND_BOOSTED, R.save_boosted(gbt), TRAFFIC_FEATURES, "t", {})
    forest = iforest.fit(nat, ANOMALY_FEATURES, n_estimators=20, seed=5)
    reg.register("forest", "v1", R.KIND_FOREST, R.save_forest(spark, forest), ANOMALY_FEATURES, "t", {})

    via_df = reg.run(FT.recent_features(nat, as_of), "traffic", "v1")
    via_sql = with_sql_prediction(reg, FT.recent_features(nat, as_of), "traffic", TRAFFIC_FEATURES, "double")
    a = {r.measure_date: r.output_feature_0 for r in via_df.collect()}
    b = {r.measure_date: r.output for r in via_sql.collect()}
    assert a.keys() == b.keys() and len(a) == 31
    assert all((a[k] is None and b[k] is None) or abs(a[k] - b[k]) < 1e-9 for k in a)
    assert any(v is None for v in a.values())  # days without weather score to null

    rows = FT.trailing_days(nat, as_of, 30)
    flags_df = {r.measure_date: r.output_feature_0 for r in reg.run(rows, "forest", "v1").collect()}
    flags_sql = {r.measure_date: r.output for r in with_sql_prediction(reg, rows, "forest", ANOMALY_FEATURES, "int").collect()}
    assert flags_df == flags_sql


def test_regression_metrics_fixture(spark):
    from cellscope.models.evaluation import regression_metrics

    df = spark.createDataFrame([(10.0, 13.0), (20.0, 16.0), (5.0, None)], "a double, p double")
    r = regression_metrics(df, "a", "p").collect()[0]
    assert r.n == 2 and r.mae == 3.5 and abs(r.rmse - 12.5 ** 0.5) < 1e-12
