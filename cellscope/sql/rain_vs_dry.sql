-- Quality on wet (rainfall >= 1.0 mm), dry and weatherless days.
WITH q AS ({curated_quality}), w AS ({daily_weather}),
t AS (
    SELECT q.*, CASE WHEN w.avg_rainfall IS NULL THEN 'no_weather' WHEN w.avg_rainfall >= 1.0 THEN 'wet' ELSE 'dry' END AS bucket
    FROM q LEFT JOIN w ON q.measure_date = w.weather_date
)
SELECT bucket, count(DISTINCT measure_date) AS days, count(*) AS area_days,
       CAST(sum(CAST(avg_download_mbps * 10 AS BIGINT)) AS DOUBLE) / (count(avg_download_mbps) * 10) AS avg_download_speed,
       CAST(sum(CAST(avg_latency_ms * 10 AS BIGINT)) AS DOUBLE) / (count(avg_latency_ms) * 10) AS avg_latency,
       CAST(sum(CAST(call_drop_rate * 100 AS BIGINT)) AS DOUBLE) / (count(call_drop_rate) * 100) AS avg_call_drop,
       CAST(sum(CAST(packet_loss_rate * 100 AS BIGINT)) AS DOUBLE) / (count(packet_loss_rate) * 100) AS avg_packet_loss,
       CAST(sum(CAST(connection_success_rate * 100 AS BIGINT)) AS DOUBLE) / (count(connection_success_rate) * 100) AS avg_connection_success
FROM t GROUP BY bucket
