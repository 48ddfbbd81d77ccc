-- Quality, equipment and weather metrics of 2025 per load status, each source row counted once.
WITH q AS ({curated_quality}), e AS ({curated_equipment}), w AS ({daily_weather}),
rows_2025 AS (
    SELECT q.*, e.equipment_status FROM q LEFT JOIN e ON q.area_id = e.area_id
    WHERE q.measure_date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'
), qm AS (
    SELECT equipment_status,
           CAST(sum(CAST(avg_download_mbps * 10 AS BIGINT)) AS DOUBLE) / (count(avg_download_mbps) * 10) AS avg_download_speed,
           sum(total_traffic_gb) AS total_traffic
    FROM rows_2025 GROUP BY equipment_status
), em AS (
    SELECT equipment_status, sum(base_station_count) AS total_base_stations, sum(max_capacity_gbps) AS total_capacity
    FROM e WHERE area_id IN (SELECT area_id FROM rows_2025) GROUP BY equipment_status
), wm AS (
    SELECT equipment_status,
           CAST(sum(CAST(round(avg_rainfall * 10) AS BIGINT)) AS DOUBLE) / (count(avg_rainfall) * 10) AS period_avg_rainfall,
           CAST(sum(CAST(round(total_snowfall * 10) AS BIGINT)) AS DOUBLE) / 10 AS period_total_snowfall
    FROM (SELECT DISTINCT equipment_status, measure_date FROM rows_2025) d JOIN w ON w.weather_date = d.measure_date
    GROUP BY equipment_status
)
SELECT qm.equipment_status, qm.avg_download_speed, qm.total_traffic, em.total_base_stations, em.total_capacity,
       wm.period_avg_rainfall, wm.period_total_snowfall
FROM qm LEFT JOIN em ON em.equipment_status IS NOT DISTINCT FROM qm.equipment_status
LEFT JOIN wm ON wm.equipment_status IS NOT DISTINCT FROM qm.equipment_status
