WITH validated(table_name, column_name, verdicts) AS (
    SELECT 'raw_weather', 'weather_id', list(regexp_full_match(weather_id, 'WX-\d{9}')) FROM raw_weather
    UNION ALL SELECT 'device_updates', 'serial_number', list(regexp_full_match(serial_number, '\d{10}'))
    FROM device_updates
    UNION ALL SELECT 'locations_raw', 'timezone',
           list(timezone = 'UTC' OR regexp_full_match(timezone, '[A-Z][a-zA-Z_]*/[A-Z][a-zA-Z_]*'))
    FROM locations_raw
    UNION ALL SELECT 'energy_consumption_raw', 'raw_data',
           list(json_valid(raw_data) AND regexp_matches(raw_data, '^\s*\{'))
    FROM energy_consumption_raw
    UNION ALL SELECT 'price_api_responses', 'request_date',
           list(request_date = coalesce(strftime(try_cast(request_date AS DATE), '%Y-%m-%d'), '2000-01-01'))
    FROM price_api_responses
), counted AS (
    SELECT table_name, column_name, coalesce(len(verdicts), 0) AS total_rows,
           coalesce(len([1 FOR v IN verdicts IF v]), 0) AS valid_rows,
           coalesce(len([1 FOR v IN verdicts IF NOT v]), 0) AS invalid_rows
    FROM validated
)
SELECT *, total_rows - valid_rows - invalid_rows AS unknown_rows,
       round_even(10000 * invalid_rows / nullif(total_rows, 0), 0) / 100 AS error_pct,
       if(total_rows > 0
          AND if(column_name = 'request_date', valid_rows = total_rows, invalid_rows / total_rows <= 0.05),
          'PASS', 'FAIL') AS result
FROM counted
