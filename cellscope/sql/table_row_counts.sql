-- Row counts of the three clean tables, ordered by table name.
WITH c AS (
    SELECT 'AREA_MASTER' AS table_name, (SELECT count(*) FROM ({load_area_master})) AS row_count
    UNION ALL SELECT 'EQUIPMENT_STATUS', (SELECT count(*) FROM ({load_equipment_snapshot}))
    UNION ALL SELECT 'NETWORK_QUALITY', (SELECT count(*) FROM ({curated_quality}))
)
SELECT table_name, row_count, CAST(row_number() OVER (ORDER BY table_name) AS INTEGER) AS position FROM c
