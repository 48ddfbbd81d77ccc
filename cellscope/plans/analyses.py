"""Business analyses over current quality, equipment and weather.

Each is a parameterised DataFrame function. Grouped means are exact (decimal sums over
non-null counts); questions that need both per-day and per-row figures aggregate per
(group, day) first and roll those partial results up, so every shuffle carries
pre-aggregated rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellscope import schemas as S
from cellscope.functions.columns import calendar_month, calendar_year, exact_mean, unscaled, unscaled_ratio
from cellscope.plans.ranking import global_position, top_k

QUALITY_MEANS = [
    ("avg_download_speed", "avg_download_mbps"),
    ("avg_latency", "avg_latency_ms"),
    ("avg_call_drop", "call_drop_rate"),
    ("avg_packet_loss", "packet_loss_rate"),
    ("avg_connection_success", "connection_success_rate"),
]


def _year_range(year_a: int, year_b: int | None = None) -> Column:
    """Date filter over whole years, written on the bare date so it reaches the Parquet scan."""
    last = year_b if year_b is not None else year_a
    return F.col("measure_date").between(F.lit(dt.date(min(year_a, last), 1, 1)), F.lit(dt.date(max(year_a, last), 12, 31)))


def bucket_quality(tagged: DataFrame) -> DataFrame:
    """Per bucket: distinct days, area-days and the five quality means.

    ``tagged`` holds current quality rows with a ``bucket`` column. Rows are reduced
    per (bucket, day) to sums and counts, then rolled up per bucket.
    """
    sums = []
    for _, src in QUALITY_MEANS:
        sums += [F.sum(unscaled(src, S.MEASURE_SCALE[src])).alias(f"s_{src}"), F.count(src).alias(f"n_{src}")]
    per_day = tagged.groupBy("bucket", "measure_date").agg(F.count(F.lit(1)).alias("rows"), *sums)
    rolled = per_day.groupBy("bucket").agg(
        F.count(F.lit(1)).cast("bigint").alias("days"),
        F.sum("rows").cast("bigint").alias("area_days"),
        *[
            unscaled_ratio(F.sum(f"s_{src}"), F.sum(f"n_{src}"), S.MEASURE_SCALE[src]).alias(name)
            for name, src in QUALITY_MEANS
        ],
    )
    return rolled.select("bucket", "days", "area_days", *[name for name, _ in QUALITY_MEANS])


def rain_vs_dry(quality: DataFrame, weather: DataFrame, threshold_mm: float = 1.0) -> DataFrame:
    """Quality on wet days (rainfall >= threshold) against dry days; days without rainfall apart."""
    rain = F.broadcast(weather.select(F.col("weather_date").alias("measure_date"), "avg_rainfall"))  # one row per day
    tagged = quality.join(rain, "measure_date", "left").withColumn(
        "bucket",
        F.when(F.col("avg_rainfall").isNull(), F.lit("no_weather"))
        .when(F.col("avg_rainfall") >= F.lit(threshold_mm), F.lit("wet"))
        .otherwise(F.lit("dry")),
    )
    return bucket_quality(tagged)


def season_impact(quality: DataFrame, months: Sequence[int] = (8, 9)) -> DataFrame:
    """Quality in the given months (typhoon season by default) against the rest."""
    tagged = quality.withColumn(
        "bucket",
        F.when(calendar_month("measure_date").isin(list(months)), F.lit("typhoon_season")).otherwise(F.lit("other")),
    )
    return bucket_quality(tagged)


def congested_area_trend(quality: DataFrame, equipment: DataFrame, status: str = S.STATUS_CONGESTED) -> DataFrame:
    """Monthly traffic of areas whose equipment status equals ``status``."""
    areas = equipment.filter(F.col("equipment_status") == F.lit(status)).select("area_id").distinct()
    rows = quality.join(areas, "area_id", "left_semi")
    return rows.groupBy(
        "area_id", calendar_year("measure_date").alias("measure_year"), calendar_month("measure_date").alias("measure_month")
    ).agg(
        F.sum("total_traffic_gb").alias("total_traffic"),
        exact_mean("total_traffic_gb", S.MEASURE_SCALE["total_traffic_gb"]).alias("avg_daily_traffic"),
        exact_mean("call_drop_rate", S.MEASURE_SCALE["call_drop_rate"]).alias("avg_call_drop"),
    )


def traffic_growth_top(quality: DataFrame, year_a: int = 2024, year_b: int = 2025, k: int = 5) -> DataFrame:
    """The ``k`` areas with the largest traffic gain from ``year_a`` to ``year_b``."""
    year = calendar_year("measure_date")
    per_area = (
        quality.filter(_year_range(year_a, year_b))
        .groupBy("area_id")
        .agg(
            F.sum(F.when(year == year_a, F.col("total_traffic_gb"))).alias("traffic_a"),
            F.sum(F.when(year == year_b, F.col("total_traffic_gb"))).alias("traffic_b"),
        )
        .filter(F.col("traffic_a").isNotNull() & F.col("traffic_b").isNotNull())
        .withColumn("gain", F.col("traffic_b") - F.col("traffic_a"))
        .withColumn(
            "growth_rate",
            F.when(F.col("traffic_a") != 0, F.col("gain").cast("double") / F.col("traffic_a").cast("double")),
        )
    )
    ranked = top_k(per_area, [F.desc("gain"), F.asc("area_id")], k)
    return ranked.select("rank", "area_id", "traffic_a", "traffic_b", "gain", "growth_rate")


def areas_by_status(equipment: DataFrame, status: str = S.STATUS_WARNING) -> DataFrame:
    """Areas at ``status``, most loaded first (nulls last), with their position."""
    rows = equipment.filter(F.col("equipment_status") == F.lit(status)).select(
        "area_id", "area_name", "region_name", "current_load_pct", "base_station_count"
    )
    ranked = global_position(rows, [F.desc_nulls_last("current_load_pct"), F.asc("area_id")])
    return ranked.select("position", "area_id", "area_name", "region_name", "current_load_pct", "base_station_count")


def monthly_speed_trend(
    quality: DataFrame, weather: DataFrame, year: int = 2025, region: str | None = None
) -> DataFrame:
    """Monthly download speed of the selected areas in ``year`` beside the month's mean temperature."""
    rows = quality.filter(_year_range(year))
    if region is not None:
        rows = rows.filter(F.col("region_name") == F.lit(region))
    scale = S.MEASURE_SCALE["avg_download_mbps"]
    per_area = rows.groupBy(calendar_month("measure_date").alias("measure_month"), "area_id").agg(
        F.sum(unscaled("avg_download_mbps", scale)).alias("s"), F.count("avg_download_mbps").alias("n")
    )
    monthly = per_area.groupBy("measure_month").agg(
        unscaled_ratio(F.sum("s"), F.sum("n"), scale).alias("avg_download_speed"),
        F.count(F.lit(1)).cast("bigint").alias("area_count"),
    )
    temps = (
        weather.filter(F.col("weather_date").between(F.lit(dt.date(year, 1, 1)), F.lit(dt.date(year, 12, 31))))
        .groupBy(calendar_month("weather_date").alias("measure_month"))
        .agg(exact_mean("avg_temperature", 1).alias("period_avg_temperature"))  # one-decimal daily values
    )
    # At most twelve monthly rows: a bounded broadcast.
    return monthly.join(F.broadcast(temps), "measure_month", "left").select(
        "measure_month", "avg_download_speed", "area_count", "period_avg_temperature"
    )


WEATHER_SIDE = ["avg_temperature_c", "precipitation_mm"]
MEASURE_SIDE = ["call_drop_rate", "avg_download_mbps", "avg_latency_ms", "packet_loss_rate", "total_traffic_gb"]


def weather_correlation(daily: DataFrame) -> DataFrame:
    """Pearson correlation of each weather value with each measure over days where both exist.

    Null when fewer than two such days or when either side has zero variance.
    """
    aggs = []
    for w in WEATHER_SIDE:
        for m in MEASURE_SIDE:
            both = F.col(w).isNotNull() & F.col(m).isNotNull()
            x, y = F.when(both, F.col(w)), F.when(both, F.col(m))
            key = f"{w}__{m}"
            aggs += [
                F.count(x).alias(f"n_{key}"),
                F.covar_samp(x, y).alias(f"c_{key}"),
                F.stddev_samp(x).alias(f"sx_{key}"),
                F.stddev_samp(y).alias(f"sy_{key}"),
            ]
    one = daily.agg(*aggs)
    rows = []
    for w in WEATHER_SIDE:
        for m in MEASURE_SIDE:
            key = f"{w}__{m}"
            denom = F.col(f"sx_{key}") * F.col(f"sy_{key}")
            corr = F.when((F.col(f"n_{key}") >= 2) & (denom > 0), F.col(f"c_{key}") / denom)
            rows.append(
                F.struct(F.lit(w).alias("weather"), F.lit(m).alias("measure"),
                         F.col(f"n_{key}").cast("bigint").alias("n"), corr.alias("correlation"))
            )
    return one.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def peak_traffic(quality: DataFrame, k: int = 10) -> DataFrame:
    """The busiest (year, month) by total traffic and its ``k`` largest areas with their share."""
    with_month = quality.select(
        "area_id", "total_traffic_gb",
        calendar_year("measure_date").alias("peak_year"), calendar_month("measure_date").alias("peak_month"),
    )
    months = with_month.groupBy("peak_year", "peak_month").agg(F.sum("total_traffic_gb").alias("month_traffic_gb"))
    peak = months.orderBy(F.desc_nulls_last("month_traffic_gb"), "peak_year", "peak_month").limit(1)
    in_peak = with_month.join(F.broadcast(peak), ["peak_year", "peak_month"])  # a single row
    per_area = in_peak.groupBy("peak_year", "peak_month", "area_id", "month_traffic_gb").agg(
        F.sum("total_traffic_gb").alias("area_traffic_gb")
    )
    ranked = top_k(per_area, [F.desc_nulls_last("area_traffic_gb"), F.asc("area_id")], k)
    return ranked.select(
        "peak_year", "peak_month", "rank", "area_id", "area_traffic_gb", "month_traffic_gb",
        F.try_divide(F.col("area_traffic_gb").cast("double"), F.col("month_traffic_gb").cast("double")).alias("share"),
    )


def equipment_load_trend(history: DataFrame, current: DataFrame) -> DataFrame:
    """Every change of an area's load status from one snapshot to the next, with both loads.

    Where both tables hold an area's snapshot of a day, ``current`` counts. Snapshots without
    a status are passed over, so a change may span one.
    """
    values = F.struct("equipment_status", "current_load_pct")
    tagged = [
        t.select("area_id", "snapshot_date", F.struct(F.lit(newer).alias("newer"), values.alias("values")).alias("snapshot"))
        for newer, t in enumerate([history, current])
    ]
    snapshots = (
        tagged[0].unionByName(tagged[1])
        .groupBy("area_id", "snapshot_date").agg(F.max("snapshot").alias("snapshot"))
        .select("area_id", "snapshot_date", "snapshot.values.*")
        .where("equipment_status is not null")
    )
    by_date = Window.partitionBy("area_id").orderBy("snapshot_date")
    return (
        snapshots.withColumns({
            "previous_date": F.lag("snapshot_date").over(by_date),
            "previous_status": F.lag("equipment_status").over(by_date),
            "previous_load_pct": F.lag("current_load_pct").over(by_date),
        })
        .where("equipment_status <> previous_status")
        .select(
            "area_id", "snapshot_date", "previous_date", "previous_status", "equipment_status", "previous_load_pct",
            "current_load_pct", (F.col("current_load_pct") - F.col("previous_load_pct")).alias("load_change"),
        )
    )


def metrics_across_tables(quality: DataFrame, equipment: DataFrame, weather: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Quality, equipment and weather metrics per load status of the areas measured from ``first`` to ``last``.

    Each table is reduced at its own grain: area-days for quality, areas for equipment and
    days for weather, so no join repeats a row that is summed.
    """
    scale = S.MEASURE_SCALE["avg_download_mbps"]
    rows = quality.filter(F.col("measure_date").between(F.lit(first), F.lit(last)))
    per_day = rows.join(equipment.select("area_id", "equipment_status"), "area_id", "left").groupBy("equipment_status", "measure_date").agg(
        F.sum(unscaled("avg_download_mbps", scale)).alias("speed"), F.count("avg_download_mbps").alias("speeds"),
        F.sum("total_traffic_gb").cast("decimal(20,1)").alias("traffic"),
    )
    days = F.broadcast(weather.select(F.col("weather_date").alias("measure_date"), "avg_rainfall", "total_snowfall"))  # one row per day
    measured = per_day.join(days, "measure_date", "left").groupBy("equipment_status").agg(
        F.when(F.sum("speeds") > 0, unscaled_ratio(F.sum("speed"), F.sum("speeds"), scale)).alias("avg_download_speed"),
        F.sum("traffic").cast("decimal(20,1)").alias("total_traffic"),
        F.when(F.count("avg_rainfall") > 0, exact_mean("avg_rainfall", 1)).alias("period_avg_rainfall"),
        (F.sum(unscaled("total_snowfall", 1)) / F.lit(10)).alias("period_total_snowfall"),
    )
    areas = equipment.join(rows.select("area_id").distinct(), "area_id", "left_semi")
    installed = areas.groupBy(F.col("equipment_status").alias("status")).agg(
        F.sum("base_station_count").alias("total_base_stations"), F.sum("max_capacity_gbps").alias("total_capacity")
    )
    return measured.join(installed, F.col("equipment_status").eqNullSafe(F.col("status")), "left").select(
        "equipment_status", "avg_download_speed", "total_traffic", "total_base_stations", "total_capacity",
        "period_avg_rainfall", "period_total_snowfall",
    )
