-- uses: gated_readings
SELECT * EXCLUDE (raw_data, broken), array_to_string(broken, ',') AS failed_rules,
       len(broken)::INT AS failed_count
FROM gated_readings
WHERE len(broken) > 0
