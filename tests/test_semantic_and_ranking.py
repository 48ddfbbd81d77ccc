import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from cellscope.plans import semantic as SM
from cellscope.plans.network_model import EQUIPMENT, NETWORK_MODEL, QUALITY, WEATHER
from cellscope.plans.ranking import global_position, top_k


def _tables(spark):
    d = Decimal
    q = spark.createDataFrame(
        [(dt.date(2025, 1, i), a, "R", d("10.0"), d("1.0")) for i in (1, 2, 3) for a in ("A", "B")],
        "measure_date date, area_id string, region_name string, avg_download_mbps decimal(10,1), total_traffic_gb decimal(10,1)",
    )
    e = spark.createDataFrame(
        [("A", "R", "正常", d("10"), d("5.0")), ("B", "R", "注意", d("20"), d("5.0"))],
        "area_id string, region_name string, equipment_status string, base_station_count decimal(10,0), max_capacity_gbps decimal(10,1)",
    )
    w = spark.createDataFrame(
        [(dt.date(2025, 1, i), 1.0, 1.0) for i in (1, 2, 3)], "weather_date date, total_snowfall double, avg_temperature double"
    )
    return {QUALITY: q, EQUIPMENT: e, WEATHER: w}


def test_multi_grain_has_no_fan_out(spark):
    out = SM.query(NETWORK_MODEL, _tables(spark), ["total_traffic", "total_base_stations"], ["region_name"]).collect()
    assert len(out) == 1
    assert out[0].total_base_stations == Decimal("30") and out[0].total_traffic == Decimal("6.0")


def test_synonym_and_relationship_dimension(spark):
    out = SM.query(NETWORK_MODEL, _tables(spark), ["総トラフィック"], ["設備ステータス"]).collect()
    assert {r.equipment_status: r.total_traffic for r in out} == {"正常": Decimal("3.0"), "注意": Decimal("3.0")}
    snow = SM.query(NETWORK_MODEL, _tables(spark), ["period_total_snowfall"], []).collect()[0][0]
    assert snow == 3.0


def test_global_position_matches_brute_force(spark):
    rows = [(f"k{i:03d}", (i * 37) % 11 if i % 5 else None) for i in range(200)]
    df = spark.createDataFrame(rows, "k string, v int").repartition(7)
    got = {r.k: r.position for r in global_position(df, [F.desc_nulls_last("v"), F.asc("k")]).collect()}
    expect = sorted(rows, key=lambda r: (r[1] is None, -(r[1] or 0), r[0]))
    assert got == {k: i + 1 for i, (k, _) in enumerate(expect)}
    top = top_k(df, [F.desc_nulls_last("v"), F.asc("k")], 5).orderBy("rank").collect()
    assert [r.k for r in top] == [k for k, _ in expect[:5]]


def test_global_position_keeps_every_row_of_wide_tables(spark, scratch):
    from cellscope.plans.ranking import global_position

    wide = spark.range(200_000).select(F.xxhash64("id").alias("k"), "id", F.repeat(F.sha2(F.col("id").cast("string"), 256), 3).alias("more"))
    wide.write.parquet(f"{scratch}/wide")
    found = global_position(spark.read.parquet(f"{scratch}/wide"), [F.col("k"), F.col("id")])
    found = found.agg(F.count(F.lit(1)), F.countDistinct("position"), F.min("position"), F.max("position")).first()
    assert tuple(found) == (200_000, 200_000, 1, 200_000)


def test_key_checks_take_more_tasks_for_more_rows(spark, monkeypatch, capsys):
    monkeypatch.setattr(SM, "TASK_ROWS", 10)
    rows = spark.createDataFrame([(f"a{i % 90}", i % 90 or None) for i in range(100)], "area_id string, day int")
    found = SM.duplicate_rows(rows, ["area_id", "day"])
    assert found.first().violations == 10
    found.explain()
    assert ", 10), REPARTITION_BY_NUM" in capsys.readouterr().out
