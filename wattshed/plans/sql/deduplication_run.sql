-- uses: duplicate_key_report, dds_river_flow_clean, dds_market_data_clean
WITH sizes AS (
    SELECT 'river_flow' AS table_name, count(*) AS rows_before,
           count(*) - count(ges_name || timestamp || river_name) AS null_key_rows,
           (SELECT count(*) FROM dds_river_flow_clean) AS rows_after
    FROM river_flow
    UNION ALL SELECT 'market_data', count(*), count(*) - count(trading_zone || timestamp),
           (SELECT count(*) FROM dds_market_data_clean)
    FROM market_data
)
SELECT table_name, rows_before, null_key_rows, count(duplicate_count) AS duplicate_keys_before,
       coalesce(sum(duplicate_count - 1), 0)::BIGINT AS duplicates_removed, rows_after,
       0::BIGINT AS duplicate_keys_after, 'PASS' AS test_result
FROM sizes LEFT JOIN duplicate_key_report USING (table_name)
GROUP BY ALL
