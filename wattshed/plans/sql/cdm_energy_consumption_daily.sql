-- uses: dds_energy_consumption
WITH days AS (
    SELECT timestamp::DATE AS date, device_id, location_id, device_name, device_type, manufacturer,
           location_name, region, city, country, count(*) AS measurements_count,
           sum(energy_kwh) AS total_energy_kwh, avg(energy_kwh) AS avg_energy_kwh,
           min(energy_kwh) AS min_energy_kwh, max(energy_kwh) AS max_energy_kwh,
           avg(voltage) AS avg_voltage, avg(current_amp) AS avg_current, avg(power_factor) AS avg_power_factor,
           avg(temperature) AS avg_temperature, avg(humidity) AS avg_humidity,
           count(*) FILTER (energy_kwh > 200) AS high_consumption_count,
           count(*) FILTER (energy_kwh < 10) AS low_consumption_count,
           count(*) FILTER (voltage NOT BETWEEN 200 AND 240) AS voltage_anomaly_count,
           count(*) FILTER (temperature > 80) AS high_temp_count,
           count(*) FILTER (temperature < 0) AS low_temp_count
    FROM dds_energy_consumption
    GROUP BY ALL
)
SELECT date, device_id, location_id, device_name, device_type, manufacturer, location_name, region, city, country,
       measurements_count, total_energy_kwh, avg_energy_kwh, min_energy_kwh, max_energy_kwh,
       avg_voltage, avg_current, avg_power_factor, avg_temperature, avg_humidity,
       round_even(10000 * high_consumption_count / measurements_count, 0) / 100 AS high_consumption_percent,
       round_even(10000 * low_consumption_count / measurements_count, 0) / 100 AS low_consumption_percent,
       round_even(10000 * voltage_anomaly_count / measurements_count, 0) / 100 AS voltage_anomaly_percent,
       round_even(10000 * high_temp_count / measurements_count, 0) / 100 AS high_temp_percent,
       round_even(10000 * low_temp_count / measurements_count, 0) / 100 AS low_temp_percent,
       high_consumption_count, low_consumption_count, voltage_anomaly_count, high_temp_count, low_temp_count,
       isodow(date)::INT AS day_of_week, month(date)::INT AS month, year(date)::INT AS year,
       CASE WHEN isodow(date) > 5 THEN 'weekend' ELSE 'weekday' END AS day_category,
       CASE WHEN month(date) IN (12, 1, 2) THEN 'winter'
            WHEN month(date) IN (3, 4, 5) THEN 'spring'
            WHEN month(date) IN (6, 7, 8) THEN 'summer'
            ELSE 'autumn' END AS season
FROM days
