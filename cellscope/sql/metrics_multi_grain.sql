-- Quality and equipment metrics per region, each over its own table's rows.
WITH q AS ({curated_quality}), e AS ({curated_equipment}),
qm AS (
    SELECT region_name,
           CAST(sum(CAST(avg_download_mbps * 10 AS BIGINT)) AS DOUBLE) / (count(avg_download_mbps) * 10) AS avg_download_speed,
           sum(total_traffic_gb) AS total_traffic
    FROM q GROUP BY region_name
),
em AS (
    SELECT region_name, sum(base_station_count) AS total_base_stations, sum(max_capacity_gbps) AS total_capacity
    FROM e GROUP BY region_name
)
SELECT coalesce(qm.region_name, em.region_name) AS region_name, qm.avg_download_speed, qm.total_traffic,
       em.total_base_stations, em.total_capacity
FROM qm FULL OUTER JOIN em ON qm.region_name IS NOT DISTINCT FROM em.region_name
