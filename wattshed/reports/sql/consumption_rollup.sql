-- uses: dds_energy_consumption
SELECT month_start,
       CASE WHEN city IS NOT NULL THEN 'city' WHEN region IS NOT NULL THEN 'region'
            WHEN country IS NOT NULL THEN 'country' WHEN manufacturer IS NOT NULL THEN 'manufacturer'
            WHEN device_type IS NOT NULL THEN 'device_type' ELSE 'total' END AS rollup_level,
       country, region, city, device_type, manufacturer, count(*) AS readings,
       count(DISTINCT device_id) AS devices, sum(energy_kwh) AS total_energy_kwh,
       avg(power_factor) AS avg_power_factor,
       avg((consumption_anomaly <> 'normal_consumption' OR voltage_anomaly <> 'normal_voltage')::INT)
           AS anomaly_share
FROM dds_energy_consumption
GROUP BY month_start, GROUPING SETS (
    (), (country), (country, region), (country, region, city), (device_type), (device_type, manufacturer)
)
