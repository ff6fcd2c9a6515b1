SELECT DISTINCT ON (timestamp, trading_zone)
       * EXCLUDE (received_at), TIMESTAMP '2025-03-20' AS inserted_at, 'dbt_clean' AS source
FROM market_data
WHERE COLUMNS(['timestamp', 'trading_zone']) IS NOT NULL
ORDER BY price_eur_mwh NULLS LAST, volume_mwh NULLS LAST
