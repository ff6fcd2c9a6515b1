-- uses: ods_energy_consumption
WITH RECURSIVE clipped(device_id, readings, passes, kept) AS (
    SELECT device_id, count(*), 0, list(energy_kwh) FROM ods_energy_consumption GROUP BY device_id
    UNION ALL
    SELECT device_id, readings, passes + 1, [x FOR x IN kept IF abs(x - mean) <= reach]
    FROM (SELECT *, list_avg(kept) AS mean, 3 * list_stddev_samp(kept) + 0.000001 AS reach FROM clipped)
    WHERE passes < 10 AND greatest(list_max(kept) - mean, mean - list_min(kept)) > reach
)
SELECT DISTINCT ON (device_id) device_id, readings, readings - len(kept) AS outliers, passes AS rounds,
       list_avg(kept) AS mean_kwh, list_stddev_samp(kept) AS stddev_kwh, list_min(kept) AS min_kwh,
       list_max(kept) AS max_kwh
FROM clipped
ORDER BY passes DESC
