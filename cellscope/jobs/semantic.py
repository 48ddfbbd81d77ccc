"""Jobs answering metric questions through the network quality semantic model."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellscope import schemas as S
from cellscope.jobs import daily as JD
from cellscope.plans import semantic as SM
from cellscope.plans.network_model import EQUIPMENT, NETWORK_MODEL, QUALITY, WEATHER
from cellscope.sources.tables import scan_table

QUALITY_METRICS = [
    "avg_download_speed", "avg_upload_speed", "avg_latency", "avg_connection_success",
    "avg_call_drop", "avg_packet_loss", "total_traffic", "avg_daily_traffic",
]


EQUIPMENT_METRICS = ["total_base_stations", "total_capacity", "avg_load"]
WEATHER_METRICS = [
    "period_avg_temperature", "period_max_temperature", "period_min_temperature", "period_avg_rainfall",
    "period_avg_humidity", "period_avg_sunlight", "period_total_snowfall", "period_avg_wind_speed",
]


def bound_tables(spark: SparkSession, folder: str, first: dt.date | None = None, last: dt.date | None = None) -> dict[str, DataFrame]:
    """The model's tables bound to current data: curated quality, distinct equipment, daily weather.

    Daily weather values are rounded to at most two decimals, so they are bound as
    decimals: period means and sums over days are then exact and independent of order.
    Of quality, only the days from ``first`` to ``last`` are read if these are given.
    """
    weather = JD.weather(spark, folder)
    weather = weather.withColumns(
        {c: F.col(c).cast("decimal(12,2)") for c in S.WEATHER_COLUMNS if c != "weather_date"}
    )
    return {
        QUALITY: JD.quality(spark, folder, None, first, last),
        EQUIPMENT: JD.equipment(spark, folder),
        WEATHER: weather,
    }


def metrics_by_dimension(spark: SparkSession, folder: str) -> DataFrame:
    out = SM.query(
        NETWORK_MODEL, bound_tables(spark, folder), QUALITY_METRICS, ["region_name", "measure_year", "measure_month"]
    )
    return out.select("region_name", "measure_year", "measure_month", *QUALITY_METRICS)


def equipment_metrics(spark: SparkSession, folder: str) -> DataFrame:
    # Metrics and dimensions are all of this table, so the quality history need not be curated for them.
    out = SM.query(
        NETWORK_MODEL, {EQUIPMENT: JD.equipment(spark, folder)}, EQUIPMENT_METRICS,
        ["region_name", "equipment_status"],
        extra=[F.count(F.lit(1)).cast("bigint").alias("area_count")],
    )
    return out.select(
        "region_name", "equipment_status", "area_count", "total_base_stations", "total_capacity", "avg_load"
    )


def weather_metrics(spark: SparkSession, folder: str) -> DataFrame:
    out = SM.query(NETWORK_MODEL, bound_tables(spark, folder), WEATHER_METRICS, ["weather_year", "weather_month"])
    return out.select("weather_year", "weather_month", *[F.col(n).cast("double").alias(n) for n in WEATHER_METRICS])


def region_month_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """All metrics side by side by region and month; equipment and weather count once per region and month."""
    by = ["region_name", "measure_year", "measure_month"]
    out = SM.query(NETWORK_MODEL, bound_tables(spark, folder), QUALITY_METRICS + EQUIPMENT_METRICS + WEATHER_METRICS, by)
    return out.select(*by, *QUALITY_METRICS, *EQUIPMENT_METRICS, *[F.col(n).cast("double").alias(n) for n in WEATHER_METRICS])


def metrics_across_relationship(spark: SparkSession, folder: str) -> DataFrame:
    out = SM.query(
        NETWORK_MODEL, bound_tables(spark, folder), ["avg_download_speed", "avg_latency", "avg_call_drop", "total_traffic"],
        ["equipment_status"], extra=[F.count(F.lit(1)).cast("bigint").alias("area_days")],
    )
    return out.select("equipment_status", "area_days", "avg_download_speed", "avg_latency", "avg_call_drop", "total_traffic")


def metrics_multi_grain(spark: SparkSession, folder: str) -> DataFrame:
    out = SM.query(
        NETWORK_MODEL, bound_tables(spark, folder),
        ["avg_download_speed", "total_traffic", "total_base_stations", "total_capacity"], ["region_name"],
    )
    return out.select("region_name", "avg_download_speed", "total_traffic", "total_base_stations", "total_capacity")


def semantic_facts(spark: SparkSession, folder: str) -> DataFrame:
    return SM.facts(
        NETWORK_MODEL, bound_tables(spark, folder), QUALITY,
        [(QUALITY, "download_speed_fact"), (QUALITY, "latency_fact"), (QUALITY, "call_drop_fact"),
         (QUALITY, "traffic_fact"), (EQUIPMENT, "base_station_count_fact"), (WEATHER, "avg_temperature_fact"),
         (WEATHER, "avg_rainfall_fact")],
        ["area_id", "region_name", "measure_date", "measure_year", "measure_month", "equipment_status"],
    ).withColumns({c: F.col(c).cast("double") for c in ["avg_temperature_fact", "avg_rainfall_fact"]})


def quality_by_weather_month(spark: SparkSession, folder: str, status: str = S.STATUS_CONGESTED) -> DataFrame:
    """Quality of the areas at one load status by the month of the day's weather; days without weather apart."""
    names = ["avg_download_speed", "avg_latency", "avg_call_drop", "total_traffic"]
    out = SM.query(
        NETWORK_MODEL, bound_tables(spark, folder), names, ["weather_year", "weather_month"],
        where={"equipment_status": lambda own: own == F.lit(status)}, extra=[F.count(F.lit(1)).alias("area_days")],
    )
    return out.select("weather_year", "weather_month", "area_days", *names)


def facts_where(
    spark: SparkSession,
    folder: str,
    first: dt.date = dt.date(2025, 1, 1),
    last: dt.date = dt.date(2025, 12, 31),
    status: str = S.STATUS_CONGESTED,
    rainfall_mm: float = 1.0,
) -> DataFrame:
    """The area-days of a period on which areas at one load status had at least ``rainfall_mm`` of rain."""
    rows = SM.facts(
        NETWORK_MODEL, bound_tables(spark, folder, first, last), QUALITY,
        [(QUALITY, "download_speed_fact"), (QUALITY, "latency_fact"), (QUALITY, "call_drop_fact"), (QUALITY, "traffic_fact"),
         (EQUIPMENT, "current_load_fact"), (WEATHER, "avg_rainfall_fact")],
        ["area_id", "measure_date", "region_name"],
        where={
            "measure_date": lambda day: day.between(F.lit(first), F.lit(last)),
            "equipment_status": lambda own: own == F.lit(status),
        },
    )
    return rows.withColumn("avg_rainfall_fact", F.col("avg_rainfall_fact").cast("double")).where(F.col("avg_rainfall_fact") >= rainfall_mm)


def describe_model(spark: SparkSession, folder: str) -> DataFrame:
    return SM.describe(NETWORK_MODEL, spark, bound_tables(spark, folder))


def validate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Declared keys and relationships checked on the raw tables: duplicates and orphans."""
    quality = scan_table(spark, folder, S.NETWORK_QUALITY)
    equipment = scan_table(spark, folder, S.EQUIPMENT_STATUS)
    areas = scan_table(spark, folder, S.AREA_MASTER)
    weather = JD.weather(spark, folder)
    return SM.constraint_report(
        [
            ("quality_key", SM.duplicate_rows(quality, ["area_id", "measure_date"])),
            ("equipment_key", SM.duplicate_rows(equipment, ["area_id"])),
            ("weather_key", SM.duplicate_rows(weather, ["weather_date"])),
            ("quality_to_area", SM.orphan_rows(quality, ["area_id"], areas, ["area_id"])),
            ("equipment_to_area", SM.orphan_rows(equipment, ["area_id"], areas, ["area_id"])),
            ("quality_to_weather", SM.orphan_rows(quality, ["measure_date"], weather, ["weather_date"])),
        ]
    )
