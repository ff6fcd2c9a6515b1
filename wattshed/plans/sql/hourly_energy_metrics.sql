-- uses: dds_energy_consumption
WITH hours AS (
    SELECT region, ['winter', 'spring', 'summer', 'autumn'][month(local_time) % 12 // 3 + 1] AS season,
           if(isodow(local_time) > 5, 'weekend', 'weekday') AS day_category, hour(local_time)::INT AS local_hour,
           count(*) AS readings, sum(energy_kwh) AS total_energy_kwh, avg(energy_kwh) AS avg_energy_kwh,
           max(energy_kwh) AS peak_energy_kwh, avg(power_factor) AS avg_power_factor
    FROM (SELECT *, timestamp + to_hours(timezone_offset_hours) AS local_time FROM dds_energy_consumption)
    WHERE energy_kwh < 10000
    GROUP BY ALL
)
SELECT *, total_energy_kwh / sum(total_energy_kwh) OVER (PARTITION BY region, season, day_category) AS share_of_day
FROM hours
