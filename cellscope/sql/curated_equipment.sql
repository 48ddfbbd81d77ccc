-- Equipment snapshot without exact repeats.
SELECT DISTINCT * FROM equipment_status
