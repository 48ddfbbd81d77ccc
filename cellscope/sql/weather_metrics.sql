-- Weather metrics by year and month over daily weather rows; means and sums exact.
WITH w AS ({daily_weather})
SELECT CAST(year(weather_date) AS INTEGER) AS weather_year, CAST(month(weather_date) AS INTEGER) AS weather_month,
       CAST(sum(CAST(round(avg_temperature * 10) AS BIGINT)) AS DOUBLE) / (count(avg_temperature) * 10) AS period_avg_temperature,
       max(max_temperature) AS period_max_temperature,
       min(min_temperature) AS period_min_temperature,
       CAST(sum(CAST(round(avg_rainfall * 10) AS BIGINT)) AS DOUBLE) / (count(avg_rainfall) * 10) AS period_avg_rainfall,
       CAST(sum(CAST(round(avg_humidity * 10) AS BIGINT)) AS DOUBLE) / (count(avg_humidity) * 10) AS period_avg_humidity,
       CAST(sum(CAST(round(avg_sunlight_hours * 100) AS BIGINT)) AS DOUBLE) / (count(avg_sunlight_hours) * 100) AS period_avg_sunlight,
       CAST(sum(CAST(round(total_snowfall * 10) AS BIGINT)) AS DOUBLE) / 10 AS period_total_snowfall,
       CAST(sum(CAST(round(avg_wind_speed * 10) AS BIGINT)) AS DOUBLE) / (count(avg_wind_speed) * 10) AS period_avg_wind_speed
FROM w GROUP BY ALL
