-- uses: dds_river_flow_clean, dds_market_data_clean
WITH counted(model, tests) AS (
    SELECT 'dds_river_flow_clean', MAP {
        'ges_name not_null': count(*) - count(ges_name),
        'timestamp not_null': count(*) - count(timestamp),
        'river_name not_null': count(*) - count(river_name),
        'water_level_m not_null': count(*) - count(water_level_m),
        'flow_rate_m3_s not_null': count(*) - count(flow_rate_m3_s),
        'power_output_mw not_null': count(*) - count(power_output_mw),
        'ges_name not_empty_string': count(*) FILTER (regexp_full_match(ges_name, ' *')),
        'river_name not_empty_string': count(*) FILTER (regexp_full_match(river_name, ' *')),
        'water_level_m accepted_range': count(*) FILTER (water_level_m NOT BETWEEN 0 AND 1000),
        'flow_rate_m3_s accepted_range': count(*) FILTER (flow_rate_m3_s NOT BETWEEN 0 AND 10000),
        'power_output_mw accepted_range': count(*) FILTER (power_output_mw NOT BETWEEN 0 AND 10000),
        '* no_duplicates': count(*) - count(DISTINCT (ges_name, timestamp, river_name))
    } FROM dds_river_flow_clean
    UNION ALL SELECT 'dds_market_data_clean', MAP {
        'timestamp not_null': count(*) - count(timestamp),
        'trading_zone not_null': count(*) - count(trading_zone),
        'price_eur_mwh not_null': count(*) - count(price_eur_mwh),
        'volume_mwh not_null': count(*) - count(volume_mwh),
        'trading_zone not_empty_string': count(*) FILTER (regexp_full_match(trading_zone, ' *')),
        'price_eur_mwh accepted_range': count(*) FILTER (price_eur_mwh NOT BETWEEN 0 AND 10000),
        'volume_mwh accepted_range': count(*) FILTER (volume_mwh NOT BETWEEN 0 AND 100000),
        '* no_duplicates': count(*) - count(DISTINCT (timestamp, trading_zone))
    } FROM dds_market_data_clean
    UNION ALL SELECT 'raw_devices', MAP {'device_id not_null': count(*) - count(device_id)} FROM devices_raw
)
SELECT model, split_part(t.key, ' ', 1) AS column_name, split_part(t.key, ' ', 2) AS test,
       t.value AS failures, if(t.value = 0, 'PASS', 'WARN') AS status
FROM (SELECT model, unnest(map_entries(tests)) AS t FROM counted)
