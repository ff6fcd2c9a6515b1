-- uses: dds_river_flow_clean, dds_market_data_clean
WITH hours AS (
    SELECT timestamp::DATE AS date, ges_name, river_name, hour(timestamp), avg(power_output_mw) AS mwh
    FROM dds_river_flow_clean WHERE power_output_mw BETWEEN 0 AND 10000 GROUP BY ALL
), prices AS (
    SELECT timestamp::DATE AS date, weighted_avg(price_eur_mwh, volume_mwh) AS price
    FROM dds_market_data_clean
    WHERE price_eur_mwh IS NOT NULL AND volume_mwh > 0 AND volume_mwh <= 100000
    GROUP BY ALL
)
SELECT date, ges_name, river_name, count(*)::INT AS observed_hours, sum(mwh) AS energy_mwh,
       price AS price_eur_mwh, sum(mwh * price) AS value_eur
FROM hours LEFT JOIN prices USING (date)
GROUP BY ALL
