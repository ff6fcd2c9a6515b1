-- uses: column_counts
WITH tests(table_name, column_name, test, failures) AS (
    SELECT table_name, column_name, 'not_null', total_rows - non_null_rows FROM column_counts
    UNION ALL SELECT 'devices_raw', 'device_id', 'unique', count(device_id)
    FROM (SELECT device_id FROM devices_raw GROUP BY 1 HAVING count(*) > 1)
    UNION ALL SELECT 'locations_raw', 'location_id', 'unique', count(location_id)
    FROM (SELECT location_id FROM locations_raw GROUP BY 1 HAVING count(*) > 1)
    UNION ALL SELECT 'raw_weather', 'weather_id', 'unique', count(weather_id)
    FROM (SELECT weather_id FROM raw_weather GROUP BY 1 HAVING count(*) > 1)
    UNION ALL SELECT 'market_data', 'price_eur_mwh', 'accepted_range', count(*)
    FROM market_data WHERE price_eur_mwh < 0
)
SELECT table_name, column_name, test, column_no, failures, if(failures = 0, 'PASS', 'WARN') AS status
FROM tests JOIN column_counts USING (table_name, column_name)
