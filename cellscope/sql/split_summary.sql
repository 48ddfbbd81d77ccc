-- Day counts and spans of the training and test periods of complete national days.
WITH d AS ({daily_network}),
c AS (
    SELECT measure_date, CASE WHEN measure_date < DATE '2025-01-01' THEN 'train' ELSE 'test' END AS split
    FROM d WHERE call_drop_rate IS NOT NULL AND total_traffic_gb IS NOT NULL AND avg_download_mbps IS NOT NULL
      AND avg_latency_ms IS NOT NULL AND packet_loss_rate IS NOT NULL AND avg_temperature_c IS NOT NULL
      AND precipitation_mm IS NOT NULL AND wind_speed_kmh IS NOT NULL
),
s AS (SELECT 'train' AS split UNION ALL SELECT 'test')
SELECT s.split, count(c.measure_date) AS n, min(c.measure_date) AS first, max(c.measure_date) AS last
FROM s LEFT JOIN c ON s.split = c.split GROUP BY s.split
