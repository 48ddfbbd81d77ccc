-- Monthly download speed of all areas in 2025 beside the month's mean temperature.
WITH q AS ({curated_quality}), w AS ({daily_weather}),
s AS (
    SELECT CAST(month(measure_date) AS INTEGER) AS measure_month,
           CAST(sum(CAST(avg_download_mbps * 10 AS BIGINT)) AS DOUBLE) / (count(avg_download_mbps) * 10) AS avg_download_speed,
           count(DISTINCT area_id) AS area_count
    FROM q WHERE year(measure_date) = 2025 GROUP BY ALL
),
t AS (
    SELECT CAST(month(weather_date) AS INTEGER) AS measure_month,
           CAST(sum(CAST(round(avg_temperature * 10) AS BIGINT)) AS DOUBLE) / (count(avg_temperature) * 10) AS period_avg_temperature
    FROM w WHERE year(weather_date) = 2025 GROUP BY ALL
)
SELECT s.measure_month, s.avg_download_speed, s.area_count, t.period_avg_temperature
FROM s LEFT JOIN t ON s.measure_month = t.measure_month
