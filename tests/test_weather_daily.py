import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from cellscope.operators import daily as D
from cellscope.operators.curate import curated_quality
from cellscope.operators.weather import daily_weather

HIST = (
    "postal_code string, country string, date_valid_std date, avg_temperature_air_2m_f decimal(6,2), "
    "max_temperature_air_2m_f decimal(6,2), min_temperature_air_2m_f decimal(6,2), tot_precipitation_in decimal(6,2), "
    "tot_snowfall_in decimal(6,2), avg_humidity_relative_2m_pct decimal(6,2), avg_radiation_solar_total_wpm2 decimal(6,2), "
    "avg_wind_speed_10m_mph decimal(6,2)"
)
D1 = dt.date(2025, 1, 6)


def _h(code, country, day, t, rain, snow, wind):
    d = Decimal
    return (code, country, day, d(t), d(t), d(t), d(rain), d(snow), d("50"), d("100"), d(wind))


def test_weather_units_and_country(spark):
    rows = [
        _h("1", "JP", D1, "32", "0", "1", "10"),
        _h("2", "JP", D1, "50", "1", "1", "10"),
        _h("2", "JP", D1, "50", "1", "1", "10"),  # repeated station row counts once
        _h("3", "US", D1, "100", "9", "9", "99"),
        _h("4", "jp", D1, "100", "9", "9", "99"),  # country match is case-sensitive
    ]
    out = daily_weather(spark.createDataFrame(rows, HIST)).collect()
    assert len(out) == 1
    r = out[0]
    assert r.avg_temperature == 5.0 and r.max_temperature == 10.0 and r.min_temperature == 0.0
    assert r.avg_rainfall == 12.7 and r.total_snowfall == 50.8 and r.avg_wind_speed == 16.1
    assert r.avg_sunlight_hours == 100.0


def test_weather_all_null_measure_gives_null(spark):
    rows = [("1", "JP", D1, None, None, None, None, None, None, None, None)]
    r = daily_weather(spark.createDataFrame(rows, HIST)).collect()[0]
    assert r.avg_temperature is None and r.total_snowfall is None and r.avg_wind_speed is None


QUAL = (
    "measure_date date, area_id string, area_name string, region_name string, avg_download_mbps decimal(10,1), "
    "avg_upload_mbps decimal(10,1), avg_latency_ms decimal(10,1), connection_success_rate decimal(5,2), "
    "call_drop_rate decimal(5,2), packet_loss_rate decimal(5,2), total_traffic_gb decimal(10,1), loaded_at timestamp"
)


def _q(day, area, traffic, loaded, drop="0.30"):
    d = Decimal
    return (day, area, "n", "r", d("100.0"), d("10.0"), d("20.0"), d("99.00"), d(drop), d("0.10"), d(traffic), loaded)


def test_curation_keeps_latest_and_ignores_repeats(spark):
    t0, t1 = dt.datetime(2025, 1, 7), dt.datetime(2025, 1, 9)
    rows = [_q(D1, "A", "10.0", t0), _q(D1, "A", "10.0", t0), _q(D1, "A", "30.0", t1), _q(D1, "B", "5.0", t0)]
    df = spark.createDataFrame(rows, QUAL)
    out = {r.area_id: r.total_traffic_gb for r in curated_quality(df).collect()}
    assert out == {"A": Decimal("30.0"), "B": Decimal("5.0")}
    # The result does not depend on row order or partitioning.
    shuffled = spark.createDataFrame(list(reversed(rows)), QUAL).repartition(3)
    assert sorted(curated_quality(shuffled).collect()) == sorted(curated_quality(df).collect())


def test_daily_network_keeps_days_without_weather(spark):
    t0 = dt.datetime(2025, 1, 7)
    q = spark.createDataFrame([_q(D1, "A", "10.0", t0), _q(D1, "B", "20.0", t0),
                               _q(D1 + dt.timedelta(days=1), "A", "7.0", t0)], QUAL)
    w = daily_weather(spark.createDataFrame([_h("1", "JP", D1, "32", "0", "0", "10")], HIST))
    out = {r.measure_date: r for r in D.daily_network(q, w).collect()}
    assert out[D1].total_traffic_gb == 15.0 and out[D1].avg_temperature_c == 0.0
    assert out[D1 + dt.timedelta(days=1)].avg_temperature_c is None


def test_national_series_matches_per_area_average(spark, data_root):
    folder = f"{data_root}/sf0.001"
    from cellscope.jobs import daily as JD

    nat = JD.daily_network(spark, folder)
    by_area = JD.daily_network_by_area(spark, folder).groupBy("measure_date").agg(
        F.avg("total_traffic_gb").alias("t")
    )
    diff = nat.join(by_area, "measure_date").filter(F.abs(F.col("t") - F.col("total_traffic_gb")) > 1e-9)
    assert diff.count() == 0
