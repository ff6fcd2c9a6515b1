SELECT device_id, timestamp, energy_kwh, (energy_kwh IS NOT NULL)::INT AS energy_consumption_completeness,
       coalesce(energy_kwh BETWEEN 0 AND 10000, false)::INT AS energy_consumption_range_check,
       (timestamp IS NOT NULL)::INT AS timestamp_format_check,
       (energy_consumption_completeness + energy_consumption_range_check + timestamp_format_check) / 3
           AS dq_score,
       dq_score >= 0.7 AS passes_gate
FROM energy_consumption_raw
