-- Area-days of congested areas on wet days of 2025.
WITH q AS ({curated_quality}), e AS ({curated_equipment}), w AS ({daily_weather})
SELECT q.area_id, q.measure_date, q.region_name, q.avg_download_mbps AS download_speed_fact, q.avg_latency_ms AS latency_fact,
       q.call_drop_rate AS call_drop_fact, q.total_traffic_gb AS traffic_fact, e.current_load_pct AS current_load_fact,
       w.avg_rainfall AS avg_rainfall_fact
FROM q JOIN e ON q.area_id = e.area_id JOIN w ON w.weather_date = q.measure_date
WHERE q.measure_date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31' AND e.equipment_status = '逼迫' AND w.avg_rainfall >= 1.0
