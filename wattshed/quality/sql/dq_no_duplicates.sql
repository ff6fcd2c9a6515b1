WITH keys(table_name, copies) AS (
    SELECT 'energy_consumption_raw', count(*) FROM energy_consumption_raw GROUP BY device_id, timestamp
    UNION ALL SELECT 'river_flow', count(*) FROM river_flow GROUP BY ges_name, timestamp, river_name
    UNION ALL SELECT 'market_data', count(*) FROM market_data GROUP BY timestamp, trading_zone
    UNION ALL SELECT 'device_updates', count(*) FROM device_updates GROUP BY device_id, updated_at
    UNION ALL SELECT unnest(['energy_consumption_raw', 'river_flow', 'market_data', 'device_updates']), 0
)
SELECT table_name, sum(copies)::BIGINT AS total_rows, count(*) - 1 AS unique_rows,
       total_rows - unique_rows AS surplus_rows, max(copies) AS max_copies,
       round_even(10000 * unique_rows / nullif(total_rows, 0), 0) / 100 AS uniqueness_pct,
       if(max_copies = 1, 'PASS', 'FAIL') AS result
FROM keys
GROUP BY table_name
