-- uses: dds_energy_consumption, dds_market_data_clean
WITH energy AS (
    SELECT hour_start, device_id, location_id, count(*) AS readings, sum(energy_kwh) AS energy_kwh
    FROM dds_energy_consumption
    GROUP BY ALL
), prices AS (
    SELECT date_trunc('hour', timestamp) AS price_hour,
           sum(price_eur_mwh * volume_mwh) / sum(volume_mwh) AS price_eur_mwh
    FROM dds_market_data_clean
    WHERE price_eur_mwh IS NOT NULL AND volume_mwh > 0 AND volume_mwh <= 100000
    GROUP BY 1
)
SELECT energy.*, price_hour, price_eur_mwh, energy_kwh * price_eur_mwh / 1000 AS cost_eur
FROM energy ASOF LEFT JOIN prices ON hour_start >= price_hour
