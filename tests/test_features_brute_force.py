"""Window features on the real national series checked against a plain pandas computation."""

import datetime as dt

import numpy as np
import pandas as pd

from cellscope.jobs import daily as JD
from cellscope.operators import features as FT

MEASURES = ["call_drop_rate", "total_traffic_gb", "avg_download_mbps", "avg_latency_ms", "packet_loss_rate",
            "avg_temperature_c", "precipitation_mm", "wind_speed_kmh"]


def _close(a: pd.Series, b: pd.Series) -> bool:
    a, b = a.to_numpy(dtype=float), b.to_numpy(dtype=float)
    return bool(np.all((np.isnan(a) & np.isnan(b)) | (np.abs(a - b) <= 1e-9 * np.maximum(1.0, np.abs(b)))))


def _national(spark, data_root):
    nat = JD.daily_network(spark, f"{data_root}/sf0.01")
    return nat, nat.toPandas().sort_values("measure_date").reset_index(drop=True)  # one row per day


def test_traffic_features_match_pandas(spark, data_root):
    nat, pdf = _national(spark, data_root)
    c = pdf.dropna(subset=MEASURES).reset_index(drop=True)
    t = c["total_traffic_gb"]
    expect = c.assign(
        traffic_lag_1=t.shift(1), traffic_lag_3=t.shift(3), traffic_lag_7=t.shift(7),
        traffic_ma_7=t.rolling(7, min_periods=7).mean(),
    ).dropna(subset=["traffic_lag_1", "traffic_lag_3", "traffic_lag_7", "traffic_ma_7"]).reset_index(drop=True)
    got = FT.traffic_features(nat).toPandas().sort_values("measure_date").reset_index(drop=True)
    assert list(got["measure_date"]) == list(expect["measure_date"])
    for col in ["traffic_lag_1", "traffic_lag_3", "traffic_lag_7", "traffic_ma_7"]:
        assert _close(got[col], expect[col]), col
    days = pd.to_datetime(got["measure_date"])
    assert list(got["day_of_week"]) == list(days.dt.dayofweek) and list(got["month"]) == list(days.dt.month)
    assert set(got.loc[days < "2025-01-01", "split"]) <= {"train"} and set(got.loc[days >= "2025-01-01", "split"]) <= {"test"}


def test_moving_average_and_recent_windows_match_pandas(spark, data_root):
    nat, pdf = _national(spark, data_root)
    t = pdf["total_traffic_gb"]
    got = FT.moving_average_pair(nat).toPandas().sort_values("measure_date").reset_index(drop=True)
    assert _close(got["traffic_ma_7"], t.rolling(7, min_periods=1).mean())
    full = t.rolling(7, min_periods=7).mean()
    assert _close(got["traffic_ma_7_full"], full)

    as_of = dt.date(2026, 2, 10)
    window = pdf[(pdf["measure_date"] >= as_of - dt.timedelta(days=45)) & (pdf["measure_date"] <= as_of)].reset_index(drop=True)
    w = window["total_traffic_gb"]
    expect = window.assign(traffic_lag_1=w.shift(1), traffic_lag_3=w.shift(3), traffic_lag_7=w.shift(7),
                           traffic_ma_7=w.rolling(7, min_periods=1).mean())
    expect = expect[(expect["measure_date"] >= as_of - dt.timedelta(days=30)) & expect["traffic_lag_7"].notna()]
    expect = expect.reset_index(drop=True)
    recent = FT.recent_features(nat, as_of).toPandas().sort_values("measure_date").reset_index(drop=True)
    assert list(recent["measure_date"]) == list(expect["measure_date"])
    for col in ["traffic_lag_1", "traffic_lag_3", "traffic_lag_7", "traffic_ma_7"]:
        assert _close(recent[col], expect[col]), col
