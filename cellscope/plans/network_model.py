"""The network quality semantic model: three tables, two relationships, 18 facts,
14 dimensions and 19 metrics.

Synonyms are the Japanese business terms analysts use for each object; a query may
name any of them instead of the object's own name.
"""

from __future__ import annotations

from cellscope.plans.semantic import Dimension, Fact, Metric, Relationship, SemanticModel, Table

QUALITY = "network_quality"
EQUIPMENT = "equipment_status"
WEATHER = "weather"

TABLES = (
    Table(QUALITY, ("area_id", "measure_date"),
          "Daily quality per area: speeds, latency, success, drop and loss rates, traffic.",
          ("通信品質", "ネットワーク品質", "品質データ", "通信データ", "nw品質", "通信速度データ", "kpi")),
    Table(EQUIPMENT, ("area_id",),
          "Equipment capacity snapshot per area: base stations, capacity, load and status.",
          ("設備", "設備状況", "設備データ", "基地局", "キャパシティ", "設備キャパシティ", "負荷")),
    Table(WEATHER, ("weather_date",),
          "National daily weather: temperature, rain, humidity, radiation, snow and wind.",
          ("気象", "天気", "気象データ", "天気データ", "気温", "降水量", "天候", "気象庁", "気象情報")),
)

RELATIONSHIPS = (
    Relationship("nq_equipment", QUALITY, EQUIPMENT, ("area_id",), ("area_id",)),
    Relationship("nq_weather", QUALITY, WEATHER, ("measure_date",), ("weather_date",)),
)

FACTS = (
    Fact(QUALITY, "download_speed_fact", "avg_download_mbps", "Mean download speed, Mbps."),
    Fact(QUALITY, "upload_speed_fact", "avg_upload_mbps", "Mean upload speed, Mbps."),
    Fact(QUALITY, "latency_fact", "avg_latency_ms", "Mean latency, ms."),
    Fact(QUALITY, "connection_success_fact", "connection_success_rate", "Connection success, percent."),
    Fact(QUALITY, "call_drop_fact", "call_drop_rate", "Call drop rate, percent."),
    Fact(QUALITY, "packet_loss_fact", "packet_loss_rate", "Packet loss rate, percent."),
    Fact(QUALITY, "traffic_fact", "total_traffic_gb", "Daily traffic of the area, GB."),
    Fact(EQUIPMENT, "base_station_count_fact", "base_station_count", "Base stations in the area."),
    Fact(EQUIPMENT, "max_capacity_fact", "max_capacity_gbps", "Maximum capacity, Gbps."),
    Fact(EQUIPMENT, "current_load_fact", "current_load_pct", "Current load, percent."),
    Fact(WEATHER, "avg_temperature_fact", "avg_temperature", "National mean temperature, °C."),
    Fact(WEATHER, "max_temperature_fact", "max_temperature", "National maximum temperature, °C."),
    Fact(WEATHER, "min_temperature_fact", "min_temperature", "National minimum temperature, °C."),
    Fact(WEATHER, "avg_rainfall_fact", "avg_rainfall", "National mean rainfall, mm."),
    Fact(WEATHER, "avg_humidity_fact", "avg_humidity", "National mean humidity, percent."),
    Fact(WEATHER, "avg_sunlight_hours_fact", "avg_sunlight_hours", "Mean solar radiation, W/m² (named hours)."),
    Fact(WEATHER, "total_snowfall_fact", "total_snowfall", "National snowfall of the day, mm."),
    Fact(WEATHER, "avg_wind_speed_fact", "avg_wind_speed", "National mean wind speed, km/h."),
)

DIMENSIONS = (
    Dimension(QUALITY, "area_id", "area_id", "Area key.", ("エリアid", "エリアコード", "基地局エリア", "エリア識別子")),
    Dimension(QUALITY, "area_name", "area_name", "Area name.", ("エリア名", "エリア", "地域名", "地区名", "基地局エリア名")),
    Dimension(QUALITY, "region_name", "region_name", "Region name.", ("地方", "地方名", "リージョン", "地域")),
    Dimension(QUALITY, "measure_date", "measure_date", "Day measured.", ("計測日", "測定日", "日付", "対象日")),
    Dimension(QUALITY, "measure_year", "cast(year(measure_date) as int)", "Year measured.", ("計測年", "年", "対象年")),
    Dimension(QUALITY, "measure_month", "cast(month(measure_date) as int)", "Month measured, 1-12.",
              ("計測月", "月", "対象月")),
    Dimension(EQUIPMENT, "area_id", "area_id", "Area key.", ("エリアid", "エリアコード")),
    Dimension(EQUIPMENT, "area_name", "area_name", "Area name.", ("エリア名", "エリア")),
    Dimension(EQUIPMENT, "region_name", "region_name", "Region name.", ("地方", "地方名")),
    Dimension(EQUIPMENT, "snapshot_date", "snapshot_date", "Snapshot day.", ("スナップショット日", "基準日", "設備確認日")),
    Dimension(EQUIPMENT, "equipment_status", "equipment_status", "Load status: normal, warning or congested.",
              ("設備ステータス", "設備状態", "設備区分", "ステータス", "負荷状態")),
    Dimension(WEATHER, "weather_date", "weather_date", "Observation day.", ("観測日", "気象日", "天気の日付", "気象観測日")),
    Dimension(WEATHER, "weather_year", "cast(year(weather_date) as int)", "Observation year.", ("観測年", "気象年")),
    Dimension(WEATHER, "weather_month", "cast(month(weather_date) as int)", "Observation month, 1-12.",
              ("観測月", "気象月")),
)

METRICS = (
    Metric(QUALITY, "avg_download_speed", "AVG", "download_speed_fact", "Mean download speed.",
           ("平均ダウンロード速度", "平均下り速度", "下り平均", "平均通信速度")),
    Metric(QUALITY, "avg_upload_speed", "AVG", "upload_speed_fact", "Mean upload speed.",
           ("平均アップロード速度", "平均上り速度", "上り平均")),
    Metric(QUALITY, "avg_latency", "AVG", "latency_fact", "Mean latency.", ("平均遅延", "平均レイテンシ", "レイテンシ平均")),
    Metric(QUALITY, "avg_connection_success", "AVG", "connection_success_fact", "Mean connection success.",
           ("平均接続成功率", "接続成功率平均", "接続率")),
    Metric(QUALITY, "avg_call_drop", "AVG", "call_drop_fact", "Mean call drop rate.", ("平均切断率", "切断率平均", "通話切断率")),
    Metric(QUALITY, "avg_packet_loss", "AVG", "packet_loss_fact", "Mean packet loss rate.",
           ("平均パケットロス率", "パケロス平均", "ロス率")),
    Metric(QUALITY, "total_traffic", "SUM", "traffic_fact", "Total traffic.",
           ("総トラフィック", "合計トラフィック", "トラフィック合計", "総通信量")),
    Metric(QUALITY, "avg_daily_traffic", "AVG", "traffic_fact", "Mean traffic per area-day.",
           ("日平均トラフィック", "日次平均トラフィック", "平均日次通信量")),
    Metric(EQUIPMENT, "total_base_stations", "SUM", "base_station_count_fact", "Total base stations.",
           ("総基地局数", "合計基地局数", "基地局数合計")),
    Metric(EQUIPMENT, "total_capacity", "SUM", "max_capacity_fact", "Total capacity.", ("総容量", "合計容量", "最大容量合計")),
    Metric(EQUIPMENT, "avg_load", "AVG", "current_load_fact", "Mean load.", ("平均負荷率", "負荷率平均", "平均設備負荷")),
    Metric(WEATHER, "period_avg_temperature", "AVG", "avg_temperature_fact", "Mean temperature over days.",
           ("平均気温", "気温平均", "平均温度")),
    Metric(WEATHER, "period_max_temperature", "MAX", "max_temperature_fact", "Highest temperature.",
           ("最高気温", "最高温度", "期間最高気温")),
    Metric(WEATHER, "period_min_temperature", "MIN", "min_temperature_fact", "Lowest temperature.",
           ("最低気温", "最低温度", "期間最低気温")),
    Metric(WEATHER, "period_avg_rainfall", "AVG", "avg_rainfall_fact", "Mean rainfall over days.", ("平均降水量", "降水量平均")),
    Metric(WEATHER, "period_avg_humidity", "AVG", "avg_humidity_fact", "Mean humidity over days.", ("平均湿度", "湿度平均")),
    Metric(WEATHER, "period_avg_sunlight", "AVG", "avg_sunlight_hours_fact", "Mean radiation over days.",
           ("平均日照時間", "日照時間平均")),
    Metric(WEATHER, "period_total_snowfall", "SUM", "total_snowfall_fact", "Total snowfall.",
           ("総降雪量", "合計降雪量", "累積降雪量")),
    Metric(WEATHER, "period_avg_wind_speed", "AVG", "avg_wind_speed_fact", "Mean wind speed over days.", ("平均風速", "風速平均")),
)

NETWORK_MODEL = SemanticModel(
    name="network_quality_model",
    tables=TABLES,
    relationships=RELATIONSHIPS,
    facts=FACTS,
    dimensions=DIMENSIONS,
    metrics=METRICS,
    comment="Network quality, equipment and weather of a mobile operator's areas.",
)
