-- uses: csv_records
SELECT DISTINCT ON (location_id)
       fields[1]::BIGINT AS location_id, fields[2] AS location_name, fields[3] AS region, fields[4] AS city,
       fields[5] AS timezone, fields[6]::DOUBLE AS latitude, fields[7]::DOUBLE AS longitude,
       fields[8] AS address, fields[9] AS postal_code, fields[10] AS country,
       if(country = 'Russia', 'domestic', 'international') AS location_type,
       CASE fields[11]::BIGINT <> 0 WHEN true THEN 'operating' WHEN false THEN 'closed' ELSE 'unknown' END
           AS business_status,
       latitude + longitude IS NOT NULL AS has_coordinates,
       coalesce(regexp_matches(address, '[^ ]'), false) AS has_address
FROM csv_records
WHERE kind = 'locations' AND problem IS NULL AND fields[1] IS NOT NULL
ORDER BY file_name DESC, line_no DESC
