SELECT device_id, location_id, timestamp, energy_kwh, NULL::VARCHAR AS quality_note, voltage, current_amp,
       power_factor, temperature, try_cast(trunc(humidity) AS TINYINT) AS humidity, received_at
FROM energy_consumption_raw
