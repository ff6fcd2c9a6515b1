-- uses: column_counts
SELECT * EXCLUDE (column_no), total_rows - non_null_rows AS null_rows,
       round_even(10000 * non_null_rows / nullif(total_rows, 0), 0) / 100 AS completeness_pct,
       if(non_null_rows / nullif(total_rows, 0) >= 0.95, 'PASS', 'FAIL') AS result
FROM column_counts
