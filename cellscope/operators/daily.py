"""Daily series of network quality beside the national weather.

The quality table is aggregated to its target grain *before* it meets the weather, and
the weather side is one row per calendar day, so it is always small enough to broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellscope import schemas as S
from cellscope.functions.columns import exact_mean


def weather_features(weather: DataFrame) -> DataFrame:
    """The three weather values the models read, renamed to their feature names."""
    return weather.select(
        F.col("weather_date").alias("measure_date"),
        *[F.col(src).alias(dst) for src, dst in S.DAILY_WEATHER_FEATURES],
    )


def daily_network(quality: DataFrame, weather: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Unweighted daily means of the five model measures beside the day's weather.

    ``quality`` holds current rows (one per area and day). ``by=()`` gives the national
    series, one row per day; ``by=("region_name",)`` or similar adds grouping keys.
    Means are the correctly rounded doubles of the exact decimal means.
    """
    return beside_weather(daily_means(quality, by), weather, by)


def daily_means(quality: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Means of the five model measures per day, and per ``by``."""
    means = [exact_mean(m, S.MEASURE_SCALE[m]).alias(m) for m in S.DAILY_MEASURES]
    return quality.groupBy(*by, "measure_date").agg(*means)


def beside_weather(per_day: DataFrame, weather: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Daily means with the weather features of their day, if there are any."""
    feats = F.broadcast(weather_features(weather))
    return per_day.join(feats, "measure_date", "left").select(*by, *S.DAILY_COLUMNS)


def daily_network_by_area(quality: DataFrame, weather: DataFrame) -> DataFrame:
    """One row per current quality row with the five measures as doubles and the day's weather."""
    q = quality.select(
        "area_id", "measure_date", *[F.col(m).cast("double").alias(m) for m in S.DAILY_MEASURES]
    )
    feats = F.broadcast(weather_features(weather))
    return q.join(feats, "measure_date", "left").select("area_id", *S.DAILY_COLUMNS)


def join_weather(quality: DataFrame, weather: DataFrame) -> DataFrame:
    """Every current quality row with all eight weather measures of its date (left join)."""
    w = F.broadcast(weather.withColumnRenamed("weather_date", "measure_date"))
    q = quality.select("area_id", "measure_date", "region_name", "total_traffic_gb", "call_drop_rate")
    return q.join(w, "measure_date", "left").select(
        "area_id",
        "measure_date",
        "region_name",
        "total_traffic_gb",
        "call_drop_rate",
        *[c for c in S.WEATHER_COLUMNS if c != "weather_date"],
    )


def join_equipment(quality: DataFrame, equipment: DataFrame) -> DataFrame:
    """Every current quality row with its area's equipment snapshot, joined on area_id only."""
    e = equipment.select(
        "area_id", "base_station_count", "max_capacity_gbps", "current_load_pct", "equipment_status"
    )
    q = quality.select("area_id", "measure_date", "total_traffic_gb")
    return q.join(e, "area_id", "left")
