-- Accepted equipment rows without exact repeats.
SELECT DISTINCT snapshot_date, area_id, area_name, region_name, base_station_count, max_capacity_gbps,
       current_load_pct, equipment_status
FROM equipment_status
WHERE snapshot_date IS NOT NULL AND area_id IS NOT NULL AND area_id <> '' AND length(area_id) <= 20
  AND (area_name IS NULL OR length(area_name) <= 200)
  AND (region_name IS NULL OR length(region_name) <= 50)
  AND (equipment_status IS NULL OR length(equipment_status) <= 20)
