WITH keyed AS (
    SELECT 'river_flow' AS table_name, ges_name, timestamp, river_name,
           [water_level_m, flow_rate_m3_s, power_output_mw] AS measures
    FROM river_flow
    UNION ALL SELECT 'market_data', 'market_data', timestamp, trading_zone, [price_eur_mwh, volume_mwh]
    FROM market_data
)
SELECT * EXCLUDE (measures), count(*) AS duplicate_count, count(DISTINCT measures) AS distinct_values
FROM keyed
WHERE COLUMNS(*) IS NOT NULL
GROUP BY ALL
HAVING duplicate_count > 1
