-- Current quality rows: the latest delivery per (area_id, measure_date).
SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY area_id, measure_date ORDER BY loaded_at DESC) AS rn
    FROM network_quality
) WHERE rn = 1
