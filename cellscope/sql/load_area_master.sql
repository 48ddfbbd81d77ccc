-- Accepted area rows, one per area_id: key present and text widths within the declared limits.
SELECT DISTINCT area_id, area_name, region_name, region_code
FROM area_master
WHERE area_id IS NOT NULL AND area_id <> '' AND length(area_id) <= 20
  AND area_name IS NOT NULL AND length(area_name) <= 200
  AND (region_name IS NULL OR length(region_name) <= 50)
  AND (region_code IS NULL OR length(region_code) <= 20)
