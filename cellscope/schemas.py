"""Table names, column orders, types and length limits of the network quality data.

The declared limits mirror the warehouse DDL the data was designed for:
identifiers VARCHAR(20), names VARCHAR(200), regions VARCHAR(50).
"""

from __future__ import annotations

from pyspark.sql import types as T

AREA_MASTER = "area_master"
NETWORK_QUALITY = "network_quality"
EQUIPMENT_STATUS = "equipment_status"
EQUIPMENT_HISTORY = "equipment_history"
HISTORY_DAY = "history_day"
LANDED_FILES = "landed_files"
SEARCH_REQUESTS = "search_requests"
SEARCH_JUDGEMENTS = "search_judgements"

# Declared text widths, in Unicode characters.
AREA_ID_MAX = 20
AREA_NAME_MAX = 200
REGION_NAME_MAX = 50
REGION_CODE_MAX = 20
STATUS_MAX = 20

# Fixed-point types of the measures.
DEC_10_1 = T.DecimalType(10, 1)
DEC_5_2 = T.DecimalType(5, 2)
DEC_5_1 = T.DecimalType(5, 1)
DEC_10_0 = T.DecimalType(10, 0)

QUALITY_MEASURES: list[tuple[str, T.DecimalType]] = [
    ("avg_download_mbps", DEC_10_1),
    ("avg_upload_mbps", DEC_10_1),
    ("avg_latency_ms", DEC_10_1),
    ("connection_success_rate", DEC_5_2),
    ("call_drop_rate", DEC_5_2),
    ("packet_loss_rate", DEC_5_2),
    ("total_traffic_gb", DEC_10_1),
]

# Column order of a quality row as delivered (the CSV header order).
QUALITY_FILE_COLUMNS = ["measure_date", "area_id", "area_name", "region_name"] + [
    name for name, _ in QUALITY_MEASURES
]
# Column order of the stored quality table.
QUALITY_COLUMNS = QUALITY_FILE_COLUMNS + ["loaded_at"]

AREA_COLUMNS = ["area_id", "area_name", "region_name", "region_code"]

EQUIPMENT_COLUMNS = [
    "snapshot_date",
    "area_id",
    "area_name",
    "region_name",
    "base_station_count",
    "max_capacity_gbps",
    "current_load_pct",
    "equipment_status",
]

# The five national measures the models read, in the order of the daily series.
DAILY_MEASURES = [
    "call_drop_rate",
    "total_traffic_gb",
    "avg_download_mbps",
    "avg_latency_ms",
    "packet_loss_rate",
]
DAILY_WEATHER_FEATURES = [
    ("avg_temperature", "avg_temperature_c"),
    ("avg_rainfall", "precipitation_mm"),
    ("avg_wind_speed", "wind_speed_kmh"),
]
DAILY_COLUMNS = ["measure_date"] + DAILY_MEASURES + [alias for _, alias in DAILY_WEATHER_FEATURES]

WEATHER_COLUMNS = [
    "weather_date",
    "avg_temperature",
    "max_temperature",
    "min_temperature",
    "avg_rainfall",
    "avg_humidity",
    "avg_sunlight_hours",
    "total_snowfall",
    "avg_wind_speed",
]

LANDED_FILES_SCHEMA = T.StructType(
    [
        T.StructField("file_path", T.StringType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("content", T.StringType()),
    ]
)

# Status values of the equipment snapshot: normal, warning, congested.
STATUS_NORMAL = "正常"
STATUS_WARNING = "注意"
STATUS_CONGESTED = "逼迫"

# Decimal scale of each quality measure, for exact means.
MEASURE_SCALE = {name: dtype.scale for name, dtype in QUALITY_MEASURES}
