-- uses: dds_energy_consumption
WITH lifetimes AS (
    SELECT device_id, device_name, device_type, manufacturer, model, location_id, location_name, region, city,
           country, count(*) AS total_measurements, count(DISTINCT timestamp::DATE) AS active_days,
           sum(energy_kwh) AS total_energy_consumed_kwh, avg(energy_kwh) AS avg_energy_per_measurement_kwh,
           max(energy_kwh) AS peak_energy_kwh, min(energy_kwh) AS min_energy_kwh,
           avg(power_factor) AS avg_power_factor, avg(voltage) AS avg_voltage, avg(current_amp) AS avg_current,
           avg(temperature) AS avg_temperature, avg(humidity) AS avg_humidity,
           count(*) FILTER (energy_kwh > 200) AS high_consumption_events,
           count(*) FILTER (energy_kwh < 10) AS low_consumption_events,
           count(*) FILTER (voltage NOT BETWEEN 200 AND 240) AS voltage_anomaly_events,
           count(*) FILTER (temperature > 80) AS high_temp_events,
           count(*) FILTER (temperature < 0) AS low_temp_events,
           min(timestamp) AS first_measurement, max(timestamp) AS last_measurement
    FROM dds_energy_consumption
    GROUP BY ALL
)
SELECT device_id, device_name, device_type, manufacturer, model, location_id, location_name, region, city, country,
       total_measurements, active_days, total_energy_consumed_kwh, avg_energy_per_measurement_kwh,
       peak_energy_kwh, min_energy_kwh, avg_power_factor, avg_voltage, avg_current, avg_temperature, avg_humidity,
       round_even(10000 * high_consumption_events / total_measurements, 0) / 100 AS high_consumption_percent,
       round_even(10000 * low_consumption_events / total_measurements, 0) / 100 AS low_consumption_percent,
       round_even(10000 * voltage_anomaly_events / total_measurements, 0) / 100 AS voltage_anomaly_percent,
       round_even(10000 * high_temp_events / total_measurements, 0) / 100 AS high_temp_percent,
       round_even(10000 * low_temp_events / total_measurements, 0) / 100 AS low_temp_percent,
       high_consumption_events, low_consumption_events, voltage_anomaly_events, high_temp_events, low_temp_events,
       first_measurement, last_measurement,
       (last_measurement::DATE - first_measurement::DATE)::INT AS measurement_period_days,
       coalesce(total_energy_consumed_kwh / nullif(measurement_period_days, 0), 0) AS avg_daily_energy_kwh,
       coalesce(total_measurements / nullif(measurement_period_days, 0), 0) AS avg_measurements_per_day,
       CASE WHEN round(avg_power_factor, 9) >= 0.95 THEN 'excellent'
            WHEN round(avg_power_factor, 9) >= 0.9 THEN 'good'
            WHEN round(avg_power_factor, 9) >= 0.85 THEN 'acceptable'
            ELSE 'poor' END AS power_factor_rating,
       CASE WHEN high_consumption_percent <= 5 THEN 'excellent'
            WHEN high_consumption_percent <= 10 THEN 'good'
            WHEN high_consumption_percent <= 20 THEN 'acceptable'
            ELSE 'poor' END AS consumption_stability_rating,
       CASE WHEN voltage_anomaly_percent <= 1 THEN 'excellent'
            WHEN voltage_anomaly_percent <= 5 THEN 'good'
            WHEN voltage_anomaly_percent <= 10 THEN 'acceptable'
            ELSE 'poor' END AS voltage_stability_rating
FROM lifetimes
