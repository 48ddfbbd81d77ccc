"""Metric queries over related tables, against values worked out by hand."""

import datetime as dt
from decimal import Decimal

import pytest

from cellscope.plans import semantic as SM
from cellscope.plans.network_model import EQUIPMENT, NETWORK_MODEL, QUALITY, WEATHER


@pytest.fixture
def tables(spark):
    days = [dt.date(2024, 12, 31), dt.date(2025, 1, 1)]
    traffic = [("a", "north", days[0], 1), ("a", "north", days[1], 2), ("b", "south", days[0], 4), ("b", "south", days[1], 8)]
    return {
        QUALITY: spark.createDataFrame([(*r[:3], Decimal(r[3])) for r in traffic], "area_id string, region_name string, measure_date date, total_traffic_gb decimal(10,1)"),
        EQUIPMENT: spark.createDataFrame([("a", "north", "normal", 10), ("b", "south", "full", 20)], "area_id string, region_name string, equipment_status string, base_station_count int"),
        WEATHER: spark.createDataFrame([(d,) for d in days], "weather_date date"),
    }


@pytest.mark.parametrize(
    "metrics, by, where, expected",
    [
        (["total_traffic"], "weather_year", None, {(2024, 5), (2025, 10)}),
        (["total_traffic"], "region_name", {"equipment_status": lambda s: s == "full"}, {("south", 12)}),
        (["total_traffic", "total_base_stations"], "equipment_status", None, {("normal", 3, 10), ("full", 12, 20)}),
        (["total_traffic", "total_base_stations"], "region_name", {"measure_date": lambda d: d >= "2025-01-01"}, {("north", 2, 10), ("south", 8, 20)}),
    ],
)
def test_related_dimensions_and_filters(tables, metrics, by, where, expected):
    assert {tuple(r) for r in SM.query(NETWORK_MODEL, tables, metrics, [by], where).collect()} == expected


def test_facts_of_filtered_rows(tables):
    rows = SM.facts(NETWORK_MODEL, tables, QUALITY, [(QUALITY, "traffic_fact")], ["area_id"], {"equipment_status": lambda s: s == "full"})
    assert sorted(map(tuple, rows.collect())) == [("b", 4), ("b", 8)]


@pytest.fixture
def rainy_tables(spark):
    """Two regions measured on different days of two months, and a day that none was measured on."""
    days = [dt.date(2025, 1, 1), dt.date(2025, 1, 2), dt.date(2025, 2, 1), dt.date(2025, 2, 2)]
    speeds = [("a", "north", days[0], 10), ("b", "north", days[0], 30), ("a", "north", days[1], 50), ("c", None, days[1], 70), ("c", None, days[2], 90)]
    stations = [("a", "normal", 1), ("b", "full", 2), ("c", "full", 4), ("d", "full", 8)]
    rain = zip(days, [1, 5, 7, 100], strict=True)
    return {
        QUALITY: spark.createDataFrame([(*r[:3], Decimal(r[3])) for r in speeds], "area_id string, region_name string, measure_date date, avg_download_mbps decimal(10,1)"),
        EQUIPMENT: spark.createDataFrame(stations, "area_id string, equipment_status string, base_station_count int"),
        WEATHER: spark.createDataFrame([(d, Decimal(mm)) for d, mm in rain], "weather_date date, avg_rainfall decimal(12,2)"),
    }


@pytest.mark.parametrize(
    "by, where, expected",
    [
        # The north was measured on two days: each day's rain counts once, though two areas were measured on the first.
        (["region_name", "measure_month"], None, {("north", 1, 30.0, 3.0, 3), (None, 1, 70.0, 5.0, 4), (None, 2, 90.0, 7.0, 4)}),
        (["measure_month"], None, {(1, 40.0, 3.0, 7), (2, 90.0, 7.0, 4)}),
        (["measure_month"], {"equipment_status": lambda s: s == "full"}, {(1, 50.0, 3.0, 6), (2, 90.0, 7.0, 4)}),
        (["equipment_status"], None, {("normal", 30.0, 3.0, 1), ("full", 190 / 3, 13 / 3, 14)}),
    ],
)
def test_tables_related_through_facts(rainy_tables, by, where, expected):
    names = ["avg_download_speed", "period_avg_rainfall", "total_base_stations"]
    found = SM.query(NETWORK_MODEL, rainy_tables, names, by, where).collect()
    assert {tuple(r) for r in found} == expected


def test_dimension_that_no_table_reaches(rainy_tables):
    with pytest.raises(KeyError, match="unknown"):
        SM.query(NETWORK_MODEL, rainy_tables, ["period_avg_rainfall"], ["colour"])
