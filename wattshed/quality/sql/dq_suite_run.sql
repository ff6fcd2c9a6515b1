-- uses: dq_completeness, dq_value_ranges, measure_values
WITH counted(table_name, column_name, check_type, total_rows, invalid_rows) AS (
    SELECT table_name, column_name, 'completeness', total_rows, null_rows
    FROM dq_completeness WHERE table_name NOT IN ('locations_raw', 'raw_weather')
    UNION ALL SELECT 'devices_raw', 'device_id', 'uniqueness', count(*), count(*) - count(DISTINCT device_id)
    FROM devices_raw
    UNION ALL SELECT table_name, column_name, 'range_check', total_rows, total_rows - valid_rows
    FROM dq_value_ranges WHERE column_name IN ('voltage', 'humidity', 'water_level_m', 'price_eur_mwh')
    UNION ALL SELECT 'energy_consumption_raw', 'raw_data', 'format_check', count(*),
           count(*) FILTER (regexp_matches(raw_data, '^$|^ | $')) FROM energy_consumption_raw
    UNION ALL SELECT 'devices_raw', 'device_name', 'format_check', count(*),
           count(*) FILTER (regexp_matches(device_name, '^$|^ | $')) FROM devices_raw
    UNION ALL SELECT 'river_flow', 'ges_name', 'format_check', count(*),
           count(*) FILTER (regexp_matches(ges_name, '^$|^ | $')) FROM river_flow
    UNION ALL SELECT 'market_data', 'trading_zone', 'format_check', count(*),
           count(*) FILTER (regexp_matches(trading_zone, '^$|^ | $')) FROM market_data
    UNION ALL SELECT table_name, column_name, 'business_rule', count(*) FILTER (present),
           count(*) FILTER (value <= 0)
    FROM measure_values WHERE column_name IN ('energy_kwh', 'power_output_mw', 'volume_mwh')
    GROUP BY table_name, column_name
)
SELECT *, round_even(10000 * invalid_rows / nullif(total_rows, 0), 0) / 100 AS error_pct,
       if(invalid_rows / nullif(total_rows, 0) <= if(check_type = 'uniqueness', 0, 0.05), 'PASS', 'FAIL')
           AS result
FROM counted
UNION ALL SELECT 'market_data', 'timestamp', 'unknown', 0, 0, 0, 'ERROR'
