"""National daily weather from station observations in imperial units.

Each station-day is converted to metric units and the stations of one country are
aggregated per day. Means are computed exactly from decimal sums and counts and
rounded half away from zero, so results do not depend on summation order or on how
the rows are partitioned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellscope.functions.columns import decimal_quotient, round_half_away

# Unit factors: inches to millimetres, miles per hour to kilometres per hour.
MM_PER_INCH = "25.4"
KMH_PER_MPH = "1.60934"


def _lit_dec(text: str):
    return F.expr(f"CAST({text} AS DECIMAL(10, 5))")


def daily_weather(history: DataFrame, country: str = "JP") -> DataFrame:
    """One row per observation date of ``country`` (exact, case-sensitive match).

    Outputs: weather_date; avg/max/min temperature in °C; avg_rainfall in mm;
    avg_humidity in percent; avg_sunlight_hours, which holds mean solar radiation in
    W/m² despite its name; total_snowfall as the day's sum in mm; avg_wind_speed in
    km/h. Exact repeated station rows count once. One digit after rounding, two for
    sunlight.
    """
    station_days = (
        history.filter(F.col("country") == F.lit(country))
        .select(
            "date_valid_std",
            "postal_code",
            "avg_temperature_air_2m_f",
            "max_temperature_air_2m_f",
            "min_temperature_air_2m_f",
            "tot_precipitation_in",
            "tot_snowfall_in",
            "avg_humidity_relative_2m_pct",
            "avg_radiation_solar_total_wpm2",
            "avg_wind_speed_10m_mph",
        )
        # Rows equal in (country, date, station) are copies; keep one per station-day.
        .dropDuplicates(["date_valid_std", "postal_code"])
    )

    def mean(col: str, factor: str | None = None, digits: int = 1):
        total = F.sum(col)
        if factor is not None:
            total = total * _lit_dec(factor)
        return round_half_away(decimal_quotient(total, F.count(col)), digits)

    avg_temp_f_sum = F.sum("avg_temperature_air_2m_f")
    avg_temp_n = F.count("avg_temperature_air_2m_f")
    # mean((f - 32) * 5 / 9) == (sum(f) - 32 n) * 5 / (9 n), computed exactly.
    avg_temperature = round_half_away(
        decimal_quotient((avg_temp_f_sum - avg_temp_n * F.lit(32)) * F.lit(5), avg_temp_n * F.lit(9)), 1
    )

    def extreme_celsius(agg):
        return round_half_away(
            decimal_quotient((agg - F.lit(32)) * F.lit(5), F.when(agg.isNotNull(), F.lit(9))), 1
        )

    return station_days.groupBy(F.col("date_valid_std").alias("weather_date")).agg(
        avg_temperature.alias("avg_temperature"),
        extreme_celsius(F.max("max_temperature_air_2m_f")).alias("max_temperature"),
        extreme_celsius(F.min("min_temperature_air_2m_f")).alias("min_temperature"),
        mean("tot_precipitation_in", MM_PER_INCH).alias("avg_rainfall"),
        mean("avg_humidity_relative_2m_pct").alias("avg_humidity"),
        mean("avg_radiation_solar_total_wpm2", digits=2).alias("avg_sunlight_hours"),
        round_half_away(F.sum("tot_snowfall_in") * _lit_dec(MM_PER_INCH), 1).alias("total_snowfall"),
        mean("avg_wind_speed_10m_mph", KMH_PER_MPH).alias("avg_wind_speed"),
    )
