-- Quality metrics of current rows grouped by the area's equipment status.
WITH q AS ({curated_quality}), e AS ({curated_equipment})
SELECT e.equipment_status, count(*) AS area_days,
       CAST(sum(CAST(q.avg_download_mbps * 10 AS BIGINT)) AS DOUBLE) / (count(q.avg_download_mbps) * 10) AS avg_download_speed,
       CAST(sum(CAST(q.avg_latency_ms * 10 AS BIGINT)) AS DOUBLE) / (count(q.avg_latency_ms) * 10) AS avg_latency,
       CAST(sum(CAST(q.call_drop_rate * 100 AS BIGINT)) AS DOUBLE) / (count(q.call_drop_rate) * 100) AS avg_call_drop,
       sum(q.total_traffic_gb) AS total_traffic
FROM q LEFT JOIN e ON q.area_id = e.area_id
GROUP BY e.equipment_status
