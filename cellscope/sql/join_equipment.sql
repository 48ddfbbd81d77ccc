-- Current quality rows with the area's equipment snapshot (left join on area_id only).
WITH q AS ({curated_quality}), e AS ({curated_equipment})
SELECT q.area_id, q.measure_date, q.total_traffic_gb, e.base_station_count, e.max_capacity_gbps,
       e.current_load_pct, e.equipment_status
FROM q LEFT JOIN e ON q.area_id = e.area_id
