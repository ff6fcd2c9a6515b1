-- uses: dds_market_data_clean
WITH delivered AS (
    SELECT *, 1 + (received_at >= '2024-10-01')::INT + (received_at >= '2025-01-01')::INT AS run
    FROM market_data
)
SELECT timestamp, trading_zone, c.price_eur_mwh, c.volume_mwh, min(run) AS first_run,
       min(run) FILTER (
           c.price_eur_mwh IS NOT DISTINCT FROM d.price_eur_mwh
           AND c.volume_mwh IS NOT DISTINCT FROM d.volume_mwh
       ) AS last_changed_run
FROM dds_market_data_clean c JOIN delivered d USING (timestamp, trading_zone)
GROUP BY ALL
