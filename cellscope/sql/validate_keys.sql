-- Declared keys and relationships checked on the raw tables.
WITH w AS ({daily_weather})
SELECT 'quality_key' AS "constraint", (SELECT count(*) FROM network_quality) - (SELECT count(*) FROM (SELECT DISTINCT area_id, measure_date FROM network_quality)) AS violations
UNION ALL
SELECT 'equipment_key', (SELECT count(*) FROM equipment_status) - (SELECT count(DISTINCT area_id) FROM equipment_status)
UNION ALL
SELECT 'weather_key', (SELECT count(*) FROM w) - (SELECT count(DISTINCT weather_date) FROM w)
UNION ALL
SELECT 'quality_to_area', (SELECT count(*) FROM network_quality WHERE area_id NOT IN (SELECT area_id FROM area_master))
UNION ALL
SELECT 'equipment_to_area', (SELECT count(*) FROM equipment_status WHERE area_id NOT IN (SELECT area_id FROM area_master))
UNION ALL
SELECT 'quality_to_weather', (SELECT count(*) FROM network_quality WHERE measure_date NOT IN (SELECT weather_date FROM w))
