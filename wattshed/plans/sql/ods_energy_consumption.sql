-- uses: gated_readings
SELECT * EXCLUDE (received_at, broken), TIMESTAMP '2025-03-20' AS inserted_at, 'raw_data' AS source,
       energy_kwh * voltage * current_amp * power_factor AS calculated_power_w,
       if(temperature > 80, 'high_temp', if(temperature < 0, 'low_temp', 'normal_temp')) AS temperature_status,
       if(humidity > 80, 'high_humidity', if(humidity < 20, 'low_humidity', 'normal_humidity'))
           AS humidity_status
FROM gated_readings
WHERE len(broken) = 0
