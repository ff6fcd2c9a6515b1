-- uses: measure_values
SELECT table_name, column_name, count(*) FILTER (present) AS total_rows, count(value) AS non_null_rows,
       avg(value) AS avg_value, min(value) AS min_value, max(value) AS max_value,
       stddev_samp(value) AS stddev_value
FROM measure_values
GROUP BY ALL
