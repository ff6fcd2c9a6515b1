-- uses: measure_values
WITH bounds(column_name, low, high) AS (
    VALUES ('energy_kwh', 0, 10000), ('voltage', 180, 250), ('power_factor', 0.5, 1), ('temperature', -50, 100),
           ('humidity', 0, 100), ('water_level_m', 0, 1000), ('flow_rate_m3_s', 0, 10000),
           ('power_output_mw', 0, 10000), ('price_eur_mwh', 0, 10000), ('volume_mwh', 0, 100000),
           ('temperature_c', -50, 60)
), counted AS (
    SELECT table_name, column_name, count(*) FILTER (present) AS total_rows,
           count(*) FILTER (present AND value IS NULL) AS null_rows,
           count(*) FILTER (value < low) AS below_rows, count(*) FILTER (value > high) AS above_rows,
           count(*) FILTER (value BETWEEN low AND high) AS valid_rows
    FROM measure_values JOIN bounds USING (column_name)
    GROUP BY ALL
)
SELECT *, round_even(10000 * (total_rows - valid_rows) / nullif(total_rows, 0), 0) / 100 AS error_pct,
       if(valid_rows = nullif(total_rows, 0), 'PASS', 'FAIL') AS strict_result,
       if((total_rows - valid_rows) / nullif(total_rows, 0) <= 0.05, 'PASS', 'FAIL') AS tolerant_result
FROM counted
