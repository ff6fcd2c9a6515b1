WITH sides AS (
    SELECT DISTINCT ON (side, device_id) side, device_id, status,
           [device_name, location_id::VARCHAR, manufacturer, model, installation_date::VARCHAR,
            last_maintenance_date::VARCHAR, status] AS cells
    FROM (
        SELECT *, 'saved' AS side FROM devices_raw
        UNION ALL BY NAME SELECT *, 'current' AS side FROM device_updates
    )
    WHERE device_id IS NOT NULL
    ORDER BY updated_at DESC NULLS LAST, device_name, location_id, manufacturer, model, installation_date,
             last_maintenance_date, status
), paired AS (
    SELECT device_id, s.side AS in_saved, c.side AS in_current, s.status AS saved_status,
           c.status AS current_status,
           list_filter(
               ['device_name', 'location_id', 'manufacturer', 'model', 'installation_date',
                'last_maintenance_date', 'status'],
               lambda name, n: s.cells[n] IS DISTINCT FROM c.cells[n]
           ) AS differing
    FROM (FROM sides WHERE side = 'saved') s FULL JOIN (FROM sides WHERE side = 'current') c USING (device_id)
)
SELECT device_id,
       CASE WHEN in_saved IS NULL THEN 'added' WHEN in_current IS NULL THEN 'removed'
            WHEN len(differing) > 0 THEN 'changed' ELSE 'unchanged' END AS change_type,
       if(change_type = 'changed', array_to_string(differing, ','), NULL) AS changed_columns,
       saved_status, current_status
FROM paired
