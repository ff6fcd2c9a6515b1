-- uses: ods_energy_consumption, ods_devices, ods_locations
SELECT r.device_id, r.location_id, timestamp, energy_kwh, energy_kwh * 1000 AS energy_wh, voltage, current_amp,
       power_factor, energy_kwh * power_factor AS actual_power_factor,
       voltage * current_amp AS apparent_power_va, calculated_power_w, temperature, humidity,
       temperature_status, humidity_status,
       if(energy_kwh > 200, 'high_consumption', if(energy_kwh < 10, 'low_consumption', 'normal_consumption'))
           AS consumption_anomaly,
       if(voltage BETWEEN 200 AND 240, 'normal_voltage', 'voltage_anomaly') AS voltage_anomaly,
       device_name, device_type, device_category, manufacturer, model, status AS device_status,
       maintenance_status AS device_maintenance_status, location_name, region, city, country, location_type,
       region_category, timezone_offset_hours, date_trunc('hour', timestamp) AS hour_start,
       timestamp::DATE::TIMESTAMP AS day_start, date_trunc('month', timestamp)::DATE AS month_start,
       isodow(timestamp)::INT AS day_of_week, hour(timestamp)::INT AS hour_of_day, r.inserted_at, r.source
FROM ods_energy_consumption r
JOIN ods_devices d ON d.device_id = r.device_id AND status = 'active'
JOIN ods_locations l ON l.location_id = r.location_id
