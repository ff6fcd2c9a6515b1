SELECT * REPLACE (power_factor / 100 AS power_factor, 'corrected' AS raw_data)
FROM energy_consumption_raw WHERE power_factor BETWEEN 50 AND 100
UNION ALL
FROM energy_consumption_raw WHERE power_factor NOT BETWEEN 50 AND 100 OR power_factor IS NULL
