-- Every raw reading with the names of the rules it breaks.
SELECT *, list_filter([
           if(device_id IS NOT NULL, NULL, 'device_id'),
           if(location_id IS NOT NULL, NULL, 'location_id'),
           if(timestamp IS NOT NULL, NULL, 'timestamp'),
           if(energy_kwh > 0, NULL, 'energy_kwh'),
           if(voltage BETWEEN 180 AND 250, NULL, 'voltage'),
           if(current_amp > 0, NULL, 'current_amp'),
           if(power_factor BETWEEN 0.5 AND 1, NULL, 'power_factor'),
           if(temperature BETWEEN -50 AND 100, NULL, 'temperature'),
           if(humidity BETWEEN 0 AND 100, NULL, 'humidity')
       ], lambda rule: rule IS NOT NULL) AS broken
FROM energy_consumption_raw
