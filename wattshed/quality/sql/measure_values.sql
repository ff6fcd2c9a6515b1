-- Every value of every measure, nulls included, and one row per measure that stands for no value.
WITH measures(table_name, present, cells) AS (
    SELECT 'energy_consumption_raw', received_at IS NOT NULL,
           MAP {'energy_kwh': energy_kwh, 'voltage': voltage, 'current_amp': current_amp,
                'power_factor': power_factor, 'temperature': temperature, 'humidity': humidity}
    FROM (FROM energy_consumption_raw UNION ALL BY NAME SELECT NULL AS received_at)
    UNION ALL SELECT 'river_flow', received_at IS NOT NULL,
           MAP {'water_level_m': water_level_m, 'flow_rate_m3_s': flow_rate_m3_s,
                'power_output_mw': power_output_mw}
    FROM (FROM river_flow UNION ALL BY NAME SELECT NULL AS received_at)
    UNION ALL SELECT 'market_data', received_at IS NOT NULL,
           MAP {'price_eur_mwh': price_eur_mwh, 'volume_mwh': volume_mwh}
    FROM (FROM market_data UNION ALL BY NAME SELECT NULL AS received_at)
    UNION ALL SELECT 'raw_weather', received_at IS NOT NULL,
           MAP {'temperature_c': temperature_c, 'humidity_percent': humidity_percent,
                'wind_speed_mps': wind_speed_mps, 'precipitation_mm': precipitation_mm}
    FROM (FROM raw_weather UNION ALL BY NAME SELECT NULL AS received_at)
)
SELECT table_name, present, unnest(map_keys(cells)) AS column_name, unnest(map_values(cells)) AS value
FROM measures
