WITH timed AS (
    SELECT run_id, dag_id, state, start_date,
           trunc((epoch_us(end_date) - epoch_us(start_date)) * 0.001)::BIGINT AS duration_ms
    FROM job_runs
)
SELECT row_number() OVER (ORDER BY duration_ms DESC, run_id)::INT AS rank_no, *
FROM timed
WHERE duration_ms IS NOT NULL
QUALIFY rank_no <= 10
