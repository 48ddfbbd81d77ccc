-- Quality metrics of current rows by region, year and month. Means are exact: the
-- integer sum of units (tenths or hundredths) divided once by count x 10^scale.
WITH q AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY area_id, measure_date ORDER BY loaded_at DESC) AS rn
        FROM network_quality
    ) WHERE rn = 1
)
SELECT
    region_name,
    CAST(year(measure_date) AS INTEGER) AS measure_year,
    CAST(month(measure_date) AS INTEGER) AS measure_month,
    CAST(sum(CAST(avg_download_mbps * 10 AS BIGINT)) AS DOUBLE) / (count(avg_download_mbps) * 10) AS avg_download_speed,
    CAST(sum(CAST(avg_upload_mbps * 10 AS BIGINT)) AS DOUBLE) / (count(avg_upload_mbps) * 10) AS avg_upload_speed,
    CAST(sum(CAST(avg_latency_ms * 10 AS BIGINT)) AS DOUBLE) / (count(avg_latency_ms) * 10) AS avg_latency,
    CAST(sum(CAST(connection_success_rate * 100 AS BIGINT)) AS DOUBLE) / (count(connection_success_rate) * 100) AS avg_connection_success,
    CAST(sum(CAST(call_drop_rate * 100 AS BIGINT)) AS DOUBLE) / (count(call_drop_rate) * 100) AS avg_call_drop,
    CAST(sum(CAST(packet_loss_rate * 100 AS BIGINT)) AS DOUBLE) / (count(packet_loss_rate) * 100) AS avg_packet_loss,
    sum(total_traffic_gb) AS total_traffic,
    CAST(sum(CAST(total_traffic_gb * 10 AS BIGINT)) AS DOUBLE) / (count(total_traffic_gb) * 10) AS avg_daily_traffic
FROM q
GROUP BY ALL
