-- uses: ods_energy_consumption
WITH versions AS (
    SELECT DISTINCT ON (device_id, updated_at) device_id, updated_at, coalesce(status, 'unknown') AS label
    FROM device_updates
    WHERE device_id IS NOT NULL AND updated_at IS NOT NULL
    ORDER BY status NULLS LAST
)
SELECT r.device_id, strftime(timestamp, '%Y%m')::INT AS month,
       coalesce(label, 'unregistered') AS status_at_reading, count(*) AS readings,
       sum(energy_kwh) AS total_energy_kwh
FROM ods_energy_consumption r ASOF LEFT JOIN versions v ON v.device_id = r.device_id AND timestamp >= updated_at
GROUP BY ALL
