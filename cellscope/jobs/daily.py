"""Jobs over the curated quality history and the national weather.

Each job takes the session and the folder holding the source tables and returns a
DataFrame. Jobs that store a table write it under the session's checkpoint folder and
return a scan of the stored rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellscope import schemas as S
from cellscope.operators import daily as D
from cellscope.operators.curate import distinct_equipment
from cellscope.operators.merge import QualityTable, following
from cellscope.operators.weather import daily_weather as weather_rollup
from cellscope.sources.store import replace_table
from cellscope.sources.tables import scan_table, table_path, workspace


def quality_table(spark: SparkSession, folder: str) -> QualityTable:
    """The stored quality table, with all history files merged into it."""
    return following(spark, workspace(spark, folder, "network_quality"), table_path(folder, S.NETWORK_QUALITY))


def quality(spark: SparkSession, folder: str, columns: list[str] | None = None, first: dt.date | None = None, last: dt.date | None = None) -> DataFrame:
    """Current quality rows (latest delivery per area and day), optionally only some columns or days.

    They are read from a stored table, one folder per month, that takes in new history files
    before it is read. Months outside the asked days are not read.
    """
    table = quality_table(spark, folder)
    if first or last:
        within = [m for m in table.merges() if m and (not first or m >= f"{first:%Y-%m}") and (not last or m <= f"{last:%Y-%m}")]
        rows = table.current(within)
    else:
        rows = table.current()
    for day, kept in ((first, F.col("measure_date") >= F.lit(first)), (last, F.col("measure_date") <= F.lit(last))):
        rows = rows.where(kept) if day else rows
    return rows.select([c for c in S.QUALITY_COLUMNS if columns is None or c in {"area_id", "measure_date", "loaded_at", *columns}])


def weather(spark: SparkSession, folder: str) -> DataFrame:
    return weather_rollup(scan_table(spark, folder, S.HISTORY_DAY))


def equipment(spark: SparkSession, folder: str) -> DataFrame:
    return distinct_equipment(scan_table(spark, folder, S.EQUIPMENT_STATUS))


def national(spark: SparkSession, folder: str) -> DataFrame:
    return D.daily_network(quality(spark, folder, S.DAILY_MEASURES), weather(spark, folder))


def curate_network_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Bring the stored quality table up to date with the history and return it."""
    return quality(spark, folder)


def daily_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Store the national daily weather table, replacing an earlier version, and return it."""
    stored = replace_table(weather(spark, folder), workspace(spark, folder, "daily_weather"))
    return stored.select(*S.WEATHER_COLUMNS)


def daily_network(spark: SparkSession, folder: str) -> DataFrame:
    return national(spark, folder)


def daily_network_by_area(spark: SparkSession, folder: str) -> DataFrame:
    return D.daily_network_by_area(quality(spark, folder, S.DAILY_MEASURES), weather(spark, folder))


def join_weather(spark: SparkSession, folder: str) -> DataFrame:
    cols = ["region_name", "total_traffic_gb", "call_drop_rate"]
    return D.join_weather(quality(spark, folder, cols), weather(spark, folder))


def join_equipment(spark: SparkSession, folder: str) -> DataFrame:
    return D.join_equipment(quality(spark, folder, ["total_traffic_gb"]), equipment(spark, folder))
