SELECT date_trunc('hour', timestamp) AS hour_key, device_id, location_id,
       strftime(timestamp, '%Y%m')::INT AS month, count(*) AS readings_count,
       sum(energy_kwh) AS hourly_energy_kwh, if(timestamp < '2025-02-01', 1, 2) AS load_run
FROM energy_consumption_raw
WHERE COLUMNS('_id$|timestamp') IS NOT NULL AND (timestamp >= '2025-02-01' OR received_at < '2025-02-15')
GROUP BY ALL
