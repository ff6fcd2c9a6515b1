-- uses: dq_suite_run
SELECT table_name, avg((result = 'PASS')::INT) FILTER (check_type = 'completeness') AS completeness_score,
       avg((result = 'PASS')::INT) FILTER (check_type IN ('range_check', 'business_rule', 'uniqueness'))
           AS rules_score,
       avg((result = 'PASS')::INT) FILTER (check_type = 'format_check') AS format_score,
       round(0.4 * completeness_score + 0.4 * rules_score + 0.2 * format_score, 6) AS dq_score,
       dq_score >= 0.7 AS passes_ods, dq_score >= 0.8 AS passes_dds, dq_score >= 0.9 AS passes_marts
FROM dq_suite_run
GROUP BY table_name
