-- Areas at warning status, most loaded first.
WITH e AS ({curated_equipment})
SELECT CAST(row_number() OVER (ORDER BY current_load_pct DESC NULLS LAST, area_id) AS INTEGER) AS position,
       area_id, area_name, region_name, current_load_pct, base_station_count
FROM e WHERE equipment_status = '注意'
