WITH counted(table_name, column_name, total_rows, unique_values) AS (
    SELECT 'devices_raw', 'device_id', count(*), count(DISTINCT device_id) FROM devices_raw
    UNION ALL SELECT 'devices_raw', 'device_name', count(*), count(DISTINCT device_name) FROM devices_raw
    UNION ALL SELECT 'locations_raw', 'location_id', count(*), count(DISTINCT location_id) FROM locations_raw
    UNION ALL SELECT 'raw_weather', 'weather_id', count(*), count(DISTINCT weather_id) FROM raw_weather
    UNION ALL SELECT 'device_updates', 'serial_number', count(*), count(DISTINCT serial_number)
    FROM device_updates
    UNION ALL SELECT 'job_runs', 'run_id', count(*), count(DISTINCT run_id) FROM job_runs
)
SELECT *, total_rows - unique_values AS duplicate_rows,
       round_even(10000 * unique_values / nullif(total_rows, 0), 0) / 100 AS uniqueness_pct,
       if(total_rows > 0 AND duplicate_rows = 0, 'PASS', 'FAIL') AS strict_result,
       if(uniqueness_pct >= 99, 'PASS', 'FAIL') AS ratio_result
FROM counted
