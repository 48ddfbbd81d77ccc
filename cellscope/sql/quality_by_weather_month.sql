-- Quality of congested areas by the month of the day's weather.
WITH q AS ({curated_quality}), e AS ({curated_equipment}), w AS ({daily_weather})
SELECT CAST(year(w.weather_date) AS INT) AS weather_year, CAST(month(w.weather_date) AS INT) AS weather_month, count(*) AS area_days,
       CAST(sum(CAST(q.avg_download_mbps * 10 AS BIGINT)) AS DOUBLE) / (count(q.avg_download_mbps) * 10) AS avg_download_speed,
       CAST(sum(CAST(q.avg_latency_ms * 10 AS BIGINT)) AS DOUBLE) / (count(q.avg_latency_ms) * 10) AS avg_latency,
       CAST(sum(CAST(q.call_drop_rate * 100 AS BIGINT)) AS DOUBLE) / (count(q.call_drop_rate) * 100) AS avg_call_drop,
       sum(q.total_traffic_gb) AS total_traffic
FROM q JOIN e ON q.area_id = e.area_id AND e.equipment_status = '逼迫'
LEFT JOIN w ON w.weather_date = q.measure_date
GROUP BY ALL
