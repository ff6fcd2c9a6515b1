SELECT *, TIMESTAMP '2025-03-20' AS inserted_at, 'raw_data' AS source,
       if(device_type IN ('electricity_meter', 'solar_panel', 'wind_turbine'), 'energy_generation',
          if(device_type = 'battery', 'energy_storage', 'other')) AS device_category,
       if(last_maintenance_date < '2024-03-20', 'maintenance_overdue',
          if(last_maintenance_date < '2024-09-20', 'maintenance_due_soon', 'maintenance_ok'))
           AS maintenance_status,
       (DATE '2025-03-20' - installation_date)::INT AS days_since_installation
FROM devices_raw
WHERE COLUMNS(* EXCLUDE (last_maintenance_date, raw_data)) IS NOT NULL
  AND status IN ('active', 'inactive', 'maintenance', 'error')
