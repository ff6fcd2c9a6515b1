WITH links(table_name, column_name, parent_table) AS (
    VALUES ('energy_consumption_raw', 'device_id', 'devices_raw'),
           ('device_updates', 'device_id', 'devices_raw'),
           ('energy_consumption_raw', 'location_id', 'locations_raw'),
           ('devices_raw', 'location_id', 'locations_raw'),
           ('raw_weather', 'location_id', 'locations_raw')
), children(table_name, column_name, id, present) AS (
    SELECT 'energy_consumption_raw', 'device_id', device_id, true FROM energy_consumption_raw
    UNION ALL SELECT 'device_updates', 'device_id', device_id, true FROM device_updates
    UNION ALL SELECT 'energy_consumption_raw', 'location_id', location_id, true FROM energy_consumption_raw
    UNION ALL SELECT 'devices_raw', 'location_id', location_id, true FROM devices_raw
    UNION ALL SELECT 'raw_weather', 'location_id', location_id, true FROM raw_weather
), parents(column_name, id, known) AS (
    SELECT 'device_id', device_id, true FROM devices_raw
    UNION SELECT 'location_id', location_id, true FROM locations_raw
), counted AS (
    SELECT table_name, column_name, parent_table, count(present) AS total_rows, count(known) AS valid_rows,
           count(present) - count(id) AS null_rows, count(id) - count(known) AS orphan_rows,
           count(DISTINCT id) FILTER (known IS NULL) AS orphan_keys
    FROM links LEFT JOIN children USING (table_name, column_name) LEFT JOIN parents USING (column_name, id)
    GROUP BY ALL
)
SELECT *, round_even(10000 * valid_rows / nullif(total_rows, 0), 0) / 100 AS integrity_pct,
       if(integrity_pct >= 99, 'PASS', 'FAIL') AS result
FROM counted
