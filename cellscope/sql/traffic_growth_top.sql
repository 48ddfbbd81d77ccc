-- The five areas with the largest traffic gain from 2024 to 2025.
WITH q AS ({curated_quality}),
a AS (
    SELECT area_id,
           sum(total_traffic_gb) FILTER (WHERE year(measure_date) = 2024) AS traffic_a,
           sum(total_traffic_gb) FILTER (WHERE year(measure_date) = 2025) AS traffic_b
    FROM q GROUP BY area_id
),
g AS (
    SELECT area_id, traffic_a, traffic_b, traffic_b - traffic_a AS gain,
           CASE WHEN traffic_a <> 0 THEN CAST(traffic_b - traffic_a AS DOUBLE) / CAST(traffic_a AS DOUBLE) END AS growth_rate
    FROM a WHERE traffic_a IS NOT NULL AND traffic_b IS NOT NULL
)
SELECT CAST(row_number() OVER (ORDER BY gain DESC, area_id) AS INTEGER) AS rank, area_id, traffic_a, traffic_b, gain, growth_rate
FROM g ORDER BY gain DESC, area_id LIMIT 5
