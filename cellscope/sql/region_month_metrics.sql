-- All metrics by region and month: equipment once per area and group, weather once per day and group.
WITH q AS ({curated_quality}), e AS ({curated_equipment}), w AS ({daily_weather}), qm AS ({metrics_by_dimension}),
groups AS (
    SELECT DISTINCT region_name, CAST(year(measure_date) AS INTEGER) AS measure_year,
           CAST(month(measure_date) AS INTEGER) AS measure_month, area_id, measure_date
    FROM q
), em AS (
    SELECT g.region_name, measure_year, measure_month, sum(base_station_count) AS total_base_stations,
           sum(max_capacity_gbps) AS total_capacity,
           CAST(sum(CAST(current_load_pct * 10 AS BIGINT)) AS DOUBLE) / (count(current_load_pct) * 10) AS avg_load
    FROM (SELECT DISTINCT region_name, measure_year, measure_month, area_id FROM groups) g JOIN e USING (area_id)
    GROUP BY ALL
), wm AS (
    SELECT region_name, measure_year, measure_month,
           CAST(sum(CAST(round(avg_temperature * 10) AS BIGINT)) AS DOUBLE) / (count(avg_temperature) * 10) AS period_avg_temperature,
           max(max_temperature) AS period_max_temperature,
           min(min_temperature) AS period_min_temperature,
           CAST(sum(CAST(round(avg_rainfall * 10) AS BIGINT)) AS DOUBLE) / (count(avg_rainfall) * 10) AS period_avg_rainfall,
           CAST(sum(CAST(round(avg_humidity * 10) AS BIGINT)) AS DOUBLE) / (count(avg_humidity) * 10) AS period_avg_humidity,
           CAST(sum(CAST(round(avg_sunlight_hours * 100) AS BIGINT)) AS DOUBLE) / (count(avg_sunlight_hours) * 100) AS period_avg_sunlight,
           CAST(sum(CAST(round(total_snowfall * 10) AS BIGINT)) AS DOUBLE) / 10 AS period_total_snowfall,
           CAST(sum(CAST(round(avg_wind_speed * 10) AS BIGINT)) AS DOUBLE) / (count(avg_wind_speed) * 10) AS period_avg_wind_speed
    FROM (SELECT DISTINCT region_name, measure_year, measure_month, measure_date FROM groups) g JOIN w ON w.weather_date = g.measure_date
    GROUP BY ALL
)
SELECT qm.*, em.total_base_stations, em.total_capacity, em.avg_load, wm.* EXCLUDE (region_name, measure_year, measure_month)
FROM qm
LEFT JOIN em ON em.region_name IS NOT DISTINCT FROM qm.region_name AND em.measure_year = qm.measure_year AND em.measure_month = qm.measure_month
LEFT JOIN wm ON wm.region_name IS NOT DISTINCT FROM qm.region_name AND wm.measure_year = qm.measure_year AND wm.measure_month = qm.measure_month
