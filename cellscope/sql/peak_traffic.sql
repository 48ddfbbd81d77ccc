-- The busiest month by total traffic and its ten largest areas.
WITH q AS ({curated_quality}),
m AS (
    SELECT CAST(year(measure_date) AS INTEGER) AS peak_year, CAST(month(measure_date) AS INTEGER) AS peak_month,
           sum(total_traffic_gb) AS month_traffic_gb
    FROM q GROUP BY ALL
),
p AS (SELECT * FROM m ORDER BY month_traffic_gb DESC NULLS LAST, peak_year, peak_month LIMIT 1),
a AS (
    SELECT p.peak_year, p.peak_month, q.area_id, sum(q.total_traffic_gb) AS area_traffic_gb, p.month_traffic_gb
    FROM q JOIN p ON year(q.measure_date) = p.peak_year AND month(q.measure_date) = p.peak_month
    GROUP BY ALL
)
SELECT peak_year, peak_month,
       CAST(row_number() OVER (ORDER BY area_traffic_gb DESC NULLS LAST, area_id) AS INTEGER) AS rank,
       area_id, area_traffic_gb, month_traffic_gb,
       CAST(area_traffic_gb AS DOUBLE) / CAST(month_traffic_gb AS DOUBLE) AS share
FROM a ORDER BY area_traffic_gb DESC NULLS LAST, area_id LIMIT 10
