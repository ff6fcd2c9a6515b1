-- Every column of the landed tables with its place, its table's rows and its non-null values.
WITH counted AS (
    SELECT 'energy_consumption_raw' AS table_name, to_json(c) AS counts
    FROM (SELECT count(*) AS all_rows, count(COLUMNS(*)) FROM energy_consumption_raw) c
    UNION ALL SELECT 'devices_raw', to_json(c)
    FROM (SELECT count(*) AS all_rows, count(COLUMNS(*)) FROM devices_raw) c
    UNION ALL SELECT 'locations_raw', to_json(c)
    FROM (SELECT count(*) AS all_rows, count(COLUMNS(*)) FROM locations_raw) c
    UNION ALL SELECT 'river_flow', to_json(c)
    FROM (SELECT count(*) AS all_rows, count(COLUMNS(*)) FROM river_flow) c
    UNION ALL SELECT 'market_data', to_json(c)
    FROM (SELECT count(*) AS all_rows, count(COLUMNS(*)) FROM market_data) c
    UNION ALL SELECT 'raw_weather', to_json(c)
    FROM (SELECT count(*) AS all_rows, count(COLUMNS(*)) FROM raw_weather) c
)
SELECT table_name, column_name, list_position(json_keys(counts), column_name) - 1 AS column_no,
       (counts ->> 'all_rows')::BIGINT AS total_rows, (counts ->> column_name)::BIGINT AS non_null_rows
FROM (SELECT *, unnest(json_keys(counts)[2:]) AS column_name FROM counted)
