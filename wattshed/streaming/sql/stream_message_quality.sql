-- uses: validated_messages
SELECT topic, date_trunc('hour', received_at) AS hour_start, count(*) AS total_messages,
       count(reason) AS bad_messages, round_even(10000 * bad_messages / total_messages, 0) / 100 AS error_pct,
       if(bad_messages / total_messages <= 0.05, 'PASS', 'FAIL') AS result,
       floor(max(epoch_us(received_at) - epoch_us(timestamp)) FILTER (reason IS NULL) * 0.000001)::BIGINT
           AS max_delay_seconds
FROM validated_messages
GROUP BY topic, hour_start
