"""Business question jobs with their default parameters."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from cellscope import schemas as S
from cellscope.jobs import daily as JD
from cellscope.plans import analyses as A
from cellscope.sources.tables import scan_table

# Quality measures the bucketed comparisons average.
QUALITY_MEANS = [src for _, src in A.QUALITY_MEANS]


def _years(*years: int) -> tuple[dt.date, dt.date]:
    """First and last day from the earliest to the latest of some years."""
    return dt.date(min(years), 1, 1), dt.date(max(years), 12, 31)


def congested_area_trend(spark: SparkSession, folder: str, status: str = S.STATUS_CONGESTED) -> DataFrame:
    q = JD.quality(spark, folder, ["total_traffic_gb", "call_drop_rate"])
    return A.congested_area_trend(q, JD.equipment(spark, folder), status)


def traffic_growth_top(spark: SparkSession, folder: str, year_a: int = 2024, year_b: int = 2025, k: int = 5) -> DataFrame:
    q = JD.quality(spark, folder, ["total_traffic_gb"], *_years(year_a, year_b))
    return A.traffic_growth_top(q, year_a, year_b, k)


def rain_vs_dry(spark: SparkSession, folder: str, threshold_mm: float = 1.0) -> DataFrame:
    return A.rain_vs_dry(JD.quality(spark, folder, QUALITY_MEANS), JD.weather(spark, folder), threshold_mm)


def season_impact(spark: SparkSession, folder: str, months: tuple[int, ...] = (8, 9)) -> DataFrame:
    return A.season_impact(JD.quality(spark, folder, QUALITY_MEANS), months)


def areas_by_status(spark: SparkSession, folder: str, status: str = S.STATUS_WARNING) -> DataFrame:
    return A.areas_by_status(JD.equipment(spark, folder), status)


def monthly_speed_trend(spark: SparkSession, folder: str, year: int = 2025, region: str | None = None) -> DataFrame:
    q = JD.quality(spark, folder, ["avg_download_mbps", "region_name"], *_years(year))
    return A.monthly_speed_trend(q, JD.weather(spark, folder), year, region)


def weather_correlation(spark: SparkSession, folder: str) -> DataFrame:
    return A.weather_correlation(JD.national(spark, folder))


def peak_traffic(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    return A.peak_traffic(JD.quality(spark, folder, ["total_traffic_gb"]), k)


def equipment_load_trend(spark: SparkSession, folder: str) -> DataFrame:
    return A.equipment_load_trend(scan_table(spark, folder, S.EQUIPMENT_HISTORY), scan_table(spark, folder, S.EQUIPMENT_STATUS))


def metrics_across_tables(
    spark: SparkSession, folder: str, first: dt.date = dt.date(2025, 1, 1), last: dt.date = dt.date(2025, 12, 31)
) -> DataFrame:
    q = JD.quality(spark, folder, ["avg_download_mbps", "total_traffic_gb"], first, last)
    return A.metrics_across_tables(q, JD.equipment(spark, folder), JD.weather(spark, folder), first, last)
