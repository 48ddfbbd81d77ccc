import datetime as dt

from pyspark.sql import functions as F

from cellscope.operators import features as FT

COLS = ["measure_date", "call_drop_rate", "total_traffic_gb", "avg_download_mbps", "avg_latency_ms",
        "packet_loss_rate", "avg_temperature_c", "precipitation_mm", "wind_speed_kmh"]
START = dt.date(2025, 1, 1)


def _series(spark, values, skip=()):
    rows = []
    for i, v in enumerate(values):
        if i + 1 in skip:
            continue
        rows.append((START + dt.timedelta(days=i), 0.3, float(v), 100.0, 20.0, 0.1, 5.0, 0.0, 10.0))
    return spark.createDataFrame(rows, ", ".join(f"{c} {'date' if c == 'measure_date' else 'double'}" for c in COLS))


def test_lags_and_means(spark):
    df = _series(spark, range(1, 11))
    feats = FT.lag_features(df)
    feats = FT.moving_average(feats, name="ma")
    feats = FT.moving_average(feats, name="ma_full", min_periods=7).orderBy("measure_date").collect()
    row8 = feats[7]
    assert (row8.traffic_lag_1, row8.traffic_lag_3, row8.traffic_lag_7) == (7.0, 5.0, 1.0)
    assert row8.ma_full == 5.0
    assert feats[1].ma == 1.5 and feats[1].ma_full is None
    full = FT.traffic_features(df).collect()
    assert len(full) == 3


def test_gap_is_skipped_not_filled(spark):
    df = _series(spark, range(1, 11), skip={5})
    rows = {r.measure_date: r for r in FT.lag_features(df).collect()}
    assert rows[START + dt.timedelta(days=5)].traffic_lag_1 == 4.0


def test_weekday_monday_zero(spark):
    df = spark.createDataFrame([(dt.date(2025, 1, 6),), (dt.date(2025, 1, 12),)], "measure_date date")
    got = [r.day_of_week for r in FT.calendar_features(df).orderBy("measure_date").collect()]
    assert got == [0, 6]


def test_trailing_days_inclusive(spark):
    days = [(dt.date(2024, 12, 1) + dt.timedelta(days=i),) for i in range(90)]
    df = spark.createDataFrame(days, "measure_date date")
    out = FT.trailing_days(df, dt.date(2025, 1, 31), 30)
    assert out.count() == 31
    assert out.agg(F.min("measure_date")).collect()[0][0] == dt.date(2025, 1, 1)


def test_split_summary_empty_split(spark):
    df = _series(spark, range(1, 5))
    out = {r.split: r for r in FT.split_summary(FT.split_train_test(df, cutoff=dt.date(2030, 1, 1))).collect()}
    assert out["train"].n == 4 and out["test"].n == 0 and out["test"].first is None
