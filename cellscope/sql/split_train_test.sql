-- Complete national days with their split at 2025-01-01.
WITH d AS ({daily_network})
SELECT measure_date, CASE WHEN measure_date < DATE '2025-01-01' THEN 'train' ELSE 'test' END AS split,
       call_drop_rate, total_traffic_gb, avg_download_mbps, avg_latency_ms, packet_loss_rate,
       avg_temperature_c, precipitation_mm, wind_speed_kmh
FROM d WHERE call_drop_rate IS NOT NULL AND total_traffic_gb IS NOT NULL AND avg_download_mbps IS NOT NULL
  AND avg_latency_ms IS NOT NULL AND packet_loss_rate IS NOT NULL AND avg_temperature_c IS NOT NULL
  AND precipitation_mm IS NOT NULL AND wind_speed_kmh IS NOT NULL
