-- Equipment metrics by region and load status over distinct snapshot rows; the mean
-- load is the exact mean of tenths, divided once.
WITH e AS (SELECT DISTINCT * FROM equipment_status)
SELECT
    region_name, equipment_status,
    count(*) AS area_count,
    sum(base_station_count) AS total_base_stations,
    sum(max_capacity_gbps) AS total_capacity,
    CAST(sum(CAST(current_load_pct * 10 AS BIGINT)) AS DOUBLE) / (count(current_load_pct) * 10) AS avg_load
FROM e
GROUP BY ALL
