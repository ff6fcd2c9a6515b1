-- Each device's latest update as each of the three loads sees it.
WITH loads(run, until) AS (
    VALUES (1, TIMESTAMP '2024-10-01'), (2, TIMESTAMP '2025-01-01'), (3, TIMESTAMP 'infinity')
)
SELECT DISTINCT ON (run, device_id)
       device_id, device_name, location_id, power_rating_max, status, last_maintenance_date, updated_at, run
FROM device_updates JOIN loads ON received_at < until
WHERE device_id IS NOT NULL AND updated_at IS NOT NULL
ORDER BY updated_at DESC, status, location_id, power_rating_max, last_maintenance_date, device_name
