"""Time-series features of daily series: lags, trailing means, calendar and splits.

Windows count rows, not calendar days, so gaps in a series are skipped rather than
filled. ``by`` names the series key; an empty ``by`` means one national series, which
is only ever used after the data is reduced to one row per day (a window without a
partition key runs in a single task).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellscope import schemas as S
from cellscope.functions.columns import calendar_month, calendar_weekday

TRAIN_TEST_CUTOFF = dt.date(2025, 1, 1)
LAGS = (1, 3, 7)


def _window(order: str, by: Sequence[str]) -> Window:
    w = Window.orderBy(order) if not by else Window.partitionBy(*by).orderBy(order)
    return w


def _as_date(value: dt.date | str) -> Column:
    return F.lit(value if isinstance(value, dt.date) else dt.date.fromisoformat(value))


def lag_features(
    df: DataFrame, col: str = "total_traffic_gb", lags: Sequence[int] = LAGS, order: str = "measure_date",
    by: Sequence[str] = (), prefix: str = "traffic_lag_",
) -> DataFrame:
    """Value of ``col`` k rows earlier within each series, for each k in ``lags``."""
    w = _window(order, by)
    return df.withColumns({f"{prefix}{k}": F.lag(col, k).over(w) for k in lags})


def moving_average(
    df: DataFrame, col: str = "total_traffic_gb", n: int = 7, order: str = "measure_date",
    by: Sequence[str] = (), name: str = "traffic_ma_7", min_periods: int | None = None,
) -> DataFrame:
    """Mean of the current and ``n - 1`` previous rows, nulls skipped.

    With ``min_periods`` the mean is null unless the frame holds that many non-null
    values; without it short frames give a value and only an all-null frame gives null.
    """
    frame = _window(order, by).rowsBetween(-(n - 1), Window.currentRow)
    mean = F.avg(F.col(col)).over(frame)
    if min_periods is not None:
        mean = F.when(F.count(F.col(col)).over(frame) >= min_periods, mean)
    return df.withColumn(name, mean)


def calendar_features(df: DataFrame, date_col: str = "measure_date") -> DataFrame:
    return df.withColumns({"day_of_week": calendar_weekday(date_col), "month": calendar_month(date_col)})


def split_label(date_col: str = "measure_date", cutoff: dt.date | str = TRAIN_TEST_CUTOFF) -> Column:
    return F.when(F.col(date_col) < _as_date(cutoff), F.lit("train")).otherwise(F.lit("test"))


def complete_days(daily: DataFrame, columns: Sequence[str] = tuple(S.DAILY_COLUMNS[1:])) -> DataFrame:
    """Rows without a null in any of ``columns``."""
    return daily.na.drop(subset=list(columns))


FEATURE_COLUMNS = ["traffic_lag_1", "traffic_lag_3", "traffic_lag_7", "traffic_ma_7", "day_of_week", "month"]


def traffic_features(
    daily: DataFrame, by: Sequence[str] = (), cutoff: dt.date | str = TRAIN_TEST_CUTOFF
) -> DataFrame:
    """Traffic model features on complete days, with the train/test split label.

    Lags and the 7-row mean (which includes the current day) are computed over the
    whole complete series before splitting, so test rows take their lags from the end
    of the training period. Rows lacking any feature are dropped.
    """
    complete = complete_days(daily)
    feats = lag_features(complete, by=by)
    feats = moving_average(feats, by=by, min_periods=7)
    feats = calendar_features(feats)
    feats = feats.na.drop(subset=FEATURE_COLUMNS)
    return feats.select(
        *by, *S.DAILY_COLUMNS, *FEATURE_COLUMNS, split_label(cutoff=cutoff).alias("split")
    )


def split_train_test(daily: DataFrame, cutoff: dt.date | str = TRAIN_TEST_CUTOFF) -> DataFrame:
    complete = complete_days(daily)
    return complete.select("measure_date", split_label(cutoff=cutoff).alias("split"), *S.DAILY_COLUMNS[1:])


def split_summary(split_rows: DataFrame) -> DataFrame:
    """Row count and date span per split; a split without rows shows n 0 and null dates."""
    spark = split_rows.sparkSession
    labels = spark.createDataFrame([("train",), ("test",)], "split string")
    stats = split_rows.groupBy("split").agg(
        F.count(F.lit(1)).alias("n"), F.min("measure_date").alias("first"), F.max("measure_date").alias("last")
    )
    return labels.join(F.broadcast(stats), "split", "left").select(
        "split", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"), "first", "last"
    )


def trailing_days(df: DataFrame, as_of: dt.date | str, days: int, date_col: str = "measure_date") -> DataFrame:
    """Rows dated within ``days`` days before ``as_of``, both bounds included."""
    end = _as_date(as_of)
    return df.filter(F.col(date_col).between(F.date_sub(end, days), end))


def recent_features(
    daily: DataFrame, as_of: dt.date | str, days: int = 30, read_days: int = 45
) -> DataFrame:
    """Scoring features of the last ``days`` days, built from a ``read_days`` read.

    Lags count rows inside the read window; the 7-row mean accepts short frames.
    Only rows with a 7-row lag are kept; weather may be null.
    """
    window_rows = trailing_days(daily, as_of, read_days)
    feats = lag_features(window_rows)
    feats = moving_average(feats)
    feats = calendar_features(feats)
    feats = trailing_days(feats, as_of, days).filter(F.col("traffic_lag_7").isNotNull())
    return feats.select(
        "measure_date", "total_traffic_gb", "traffic_lag_1", "traffic_lag_3", "traffic_lag_7", "traffic_ma_7",
        "day_of_week", "month", "avg_temperature_c", "precipitation_mm", "wind_speed_kmh",
    )


def recent_complete_days(
    daily: DataFrame, as_of: dt.date | str, n: int = 30, read_days: int = 45
) -> DataFrame:
    """The ``n`` latest complete days of a ``read_days`` read with full features, newest first."""
    window_rows = complete_days(trailing_days(daily, as_of, read_days))
    feats = lag_features(window_rows)
    feats = moving_average(feats, min_periods=7)
    feats = calendar_features(feats).na.drop(subset=FEATURE_COLUMNS)
    newest = Window.orderBy(F.desc("measure_date"))
    ranked = feats.withColumn("position", F.row_number().over(newest).cast("int"))
    return ranked.filter(F.col("position") <= n).select(
        "measure_date", "total_traffic_gb", "traffic_lag_1", "traffic_lag_7", "traffic_ma_7", "position"
    )


def moving_average_pair(daily: DataFrame) -> DataFrame:
    """Both 7-row means of national traffic: short frames allowed, and full frames only."""
    out = moving_average(daily, name="traffic_ma_7")
    out = moving_average(out, name="traffic_ma_7_full", min_periods=7)
    return out.select("measure_date", "total_traffic_gb", "traffic_ma_7", "traffic_ma_7_full")
