-- Changes of an area's load status between equipment snapshots.
WITH snapshots AS (
    SELECT DISTINCT area_id, snapshot_date, equipment_status, current_load_pct FROM equipment_status
    UNION ALL
    SELECT DISTINCT area_id, snapshot_date, equipment_status, current_load_pct FROM equipment_history h
    WHERE NOT EXISTS (SELECT 1 FROM equipment_status e WHERE e.area_id = h.area_id AND e.snapshot_date = h.snapshot_date)
), ordered AS (
    SELECT *, lag(snapshot_date) OVER w AS previous_date, lag(equipment_status) OVER w AS previous_status,
           lag(current_load_pct) OVER w AS previous_load_pct
    FROM snapshots WHERE equipment_status IS NOT NULL
    WINDOW w AS (PARTITION BY area_id ORDER BY snapshot_date)
)
SELECT area_id, snapshot_date, previous_date, previous_status, equipment_status, previous_load_pct, current_load_pct,
       current_load_pct - previous_load_pct AS load_change
FROM ordered WHERE equipment_status <> previous_status
