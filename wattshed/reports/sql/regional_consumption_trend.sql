-- uses: dds_energy_consumption
WITH days AS (
    SELECT region, timestamp::DATE AS date, sum(energy_kwh) AS kwh FROM dds_energy_consumption GROUP BY ALL
)
SELECT d.region, d.date, d.kwh AS total_energy_kwh, sum(e.kwh) FILTER (d.date - e.date < 7) / 7 AS avg_7d_kwh,
       sum(e.kwh) FILTER (d.date - e.date = 7) AS week_ago_kwh, d.kwh / week_ago_kwh AS week_ratio,
       sum(e.kwh) FILTER (d.date - e.date < day(d.date)) AS month_to_date_kwh
FROM days d JOIN days e ON e.region = d.region AND e.date <= d.date
GROUP BY d.region, d.date, d.kwh
