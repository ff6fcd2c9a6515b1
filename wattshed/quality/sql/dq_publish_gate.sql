-- uses: gated_readings
WITH months AS (
    SELECT unnest(['dev', 'test', 'prod', 'staging']) AS environment,
           coalesce(strftime(timestamp, '%Y%m')::INT, 0) AS month,
           unnest([0.1, 0.2, 0.05, 0.1])::DOUBLE AS threshold, count(*) AS total_rows,
           count(*) FILTER (len(broken) > 0) AS failed_rows
    FROM gated_readings
    GROUP BY month
)
SELECT *, failed_rows / total_rows AS failure_share, failure_share <= threshold AS published,
       if(published, total_rows - failed_rows, 0) AS published_rows
FROM months
