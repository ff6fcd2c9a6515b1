-- uses: dq_table_scores
WITH grades(low, high, alert_severity, action_required) AS (
    VALUES (0, 0.8, 'HIGH', 'Immediate attention required'), (0.8, 0.9, 'MEDIUM', 'Review recommended'),
           (0.9, 0.95, 'LOW', 'No action needed')
)
SELECT table_name, 'DQ ALERT' AS alert_type, dq_score, quality_rating, total_checks, failed_checks,
       alert_severity, action_required, row_number() OVER (ORDER BY dq_score, table_name)::INT AS rank_no
FROM dq_table_scores JOIN grades ON dq_score >= low AND dq_score < high
