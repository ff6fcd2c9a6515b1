WITH validated(rule_name, table_name, verdicts) AS (
    SELECT 'positive_energy', 'energy_consumption_raw', list(energy_kwh > 0) FROM energy_consumption_raw
    UNION ALL SELECT 'not_from_future', 'energy_consumption_raw', list(timestamp <= received_at)
    FROM energy_consumption_raw
    UNION ALL SELECT 'serviced_after_install', 'devices_raw', list(last_maintenance_date >= installation_date)
    FROM devices_raw
    UNION ALL SELECT 'next_service_later', 'device_updates', list(next_maintenance_date > last_maintenance_date)
    FROM device_updates
    UNION ALL SELECT 'updated_after_created', 'device_updates', list(updated_at >= created_at)
    FROM device_updates
    UNION ALL SELECT 'ends_after_start', 'job_runs', list(end_date >= start_date) FROM job_runs
), counted AS (
    SELECT rule_name, table_name, coalesce(len(verdicts), 0) AS total_rows,
           coalesce(len([1 FOR v IN verdicts IF v]), 0) AS valid_rows,
           coalesce(len([1 FOR v IN verdicts IF NOT v]), 0) AS invalid_rows
    FROM validated
)
SELECT *, total_rows - valid_rows - invalid_rows AS unknown_rows,
       round_even(10000 * invalid_rows / nullif(total_rows, 0), 0) / 100 AS error_pct,
       if(invalid_rows / nullif(total_rows, 0) <= 0.05, 'PASS', 'FAIL') AS business_result,
       if(valid_rows = nullif(total_rows, 0), 'PASS', 'FAIL') AS consistency_result
FROM counted
