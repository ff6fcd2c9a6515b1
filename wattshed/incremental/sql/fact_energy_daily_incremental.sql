SELECT timestamp::DATE AS date_key, device_id, location_id, sum(energy_kwh) AS daily_energy_kwh,
       count(*) AS readings_count, avg(energy_kwh) AS avg_energy_kwh,
       if(max(received_at) < '2025-02-01', 1, 2) AS load_run
FROM energy_consumption_raw
WHERE COLUMNS('_id$') IS NOT NULL AND timestamp >= '2024-01-01'
GROUP BY ALL
