-- National daily series: exact means of current rows per day beside the day's weather.
WITH q AS ({curated_quality}), daily AS (
    SELECT
        measure_date,
        CAST(sum(CAST(call_drop_rate * 100 AS BIGINT)) AS DOUBLE) / (count(call_drop_rate) * 100) AS call_drop_rate,
        CAST(sum(CAST(total_traffic_gb * 10 AS BIGINT)) AS DOUBLE) / (count(total_traffic_gb) * 10) AS total_traffic_gb,
        CAST(sum(CAST(avg_download_mbps * 10 AS BIGINT)) AS DOUBLE) / (count(avg_download_mbps) * 10) AS avg_download_mbps,
        CAST(sum(CAST(avg_latency_ms * 10 AS BIGINT)) AS DOUBLE) / (count(avg_latency_ms) * 10) AS avg_latency_ms,
        CAST(sum(CAST(packet_loss_rate * 100 AS BIGINT)) AS DOUBLE) / (count(packet_loss_rate) * 100) AS packet_loss_rate
    FROM q
    GROUP BY measure_date
), weather AS ({daily_weather})
SELECT d.*, w.avg_temperature AS avg_temperature_c, w.avg_rainfall AS precipitation_mm, w.avg_wind_speed AS wind_speed_kmh
FROM daily d LEFT JOIN weather w ON d.measure_date = w.weather_date
