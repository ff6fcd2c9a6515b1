SELECT unit, date_trunc(unit, timestamp) AS bucket_start, location_id, count(*) AS readings,
       count(DISTINCT device_id) AS devices, sum(energy_kwh) AS energy_kwh
FROM (SELECT *, unnest(['hour', 'day', 'month']) AS unit FROM energy_consumption_raw)
WHERE location_id IS NOT NULL AND timestamp IS NOT NULL
GROUP BY ALL
