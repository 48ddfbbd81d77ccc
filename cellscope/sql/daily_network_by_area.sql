-- Per-area daily rows as doubles beside the day's weather.
WITH q AS ({curated_quality}), w AS ({daily_weather})
SELECT q.area_id, q.measure_date,
       CAST(q.call_drop_rate AS DOUBLE) AS call_drop_rate, CAST(q.total_traffic_gb AS DOUBLE) AS total_traffic_gb,
       CAST(q.avg_download_mbps AS DOUBLE) AS avg_download_mbps, CAST(q.avg_latency_ms AS DOUBLE) AS avg_latency_ms,
       CAST(q.packet_loss_rate AS DOUBLE) AS packet_loss_rate,
       w.avg_temperature AS avg_temperature_c, w.avg_rainfall AS precipitation_mm, w.avg_wind_speed AS wind_speed_kmh
FROM q LEFT JOIN w ON q.measure_date = w.weather_date
