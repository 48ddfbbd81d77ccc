-- Monthly traffic of the areas whose equipment is congested.
WITH q AS ({curated_quality}), e AS ({curated_equipment})
SELECT q.area_id, CAST(year(q.measure_date) AS INTEGER) AS measure_year, CAST(month(q.measure_date) AS INTEGER) AS measure_month,
       sum(q.total_traffic_gb) AS total_traffic,
       CAST(sum(CAST(q.total_traffic_gb * 10 AS BIGINT)) AS DOUBLE) / (count(q.total_traffic_gb) * 10) AS avg_daily_traffic,
       CAST(sum(CAST(q.call_drop_rate * 100 AS BIGINT)) AS DOUBLE) / (count(q.call_drop_rate) * 100) AS avg_call_drop
FROM q WHERE q.area_id IN (SELECT area_id FROM e WHERE equipment_status = '逼迫')
GROUP BY ALL
