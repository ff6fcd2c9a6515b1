-- Every data line of an upload with its unquoted fields, and its problem if it has one.
-- A letter per field gives its type: integer, float, text, date, or a date with seconds.
WITH kinds(kind, types) AS (
    VALUES ('device_types', 'ittiiii'), ('devices', 'itiidiittttddss'), ('locations', 'ittttffttti')
), split AS (
    SELECT file_name, line_no, line, kind, types,
           list_transform(
               regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1),
               lambda f: nullif(if(f LIKE '"%', replace(f[2:-2], '""', '"'), f), '')
           ) AS fields
    FROM csv_file_lines JOIN kinds ON starts_with(file_name, kind)
    WHERE line_no > 1
)
SELECT file_name, line_no, line, kind, fields,
       CASE
           WHEN NOT regexp_full_match(line || ',', '(("([^"]|"")*"|[^",]*),)+') THEN 'broken_quoting'
           WHEN len(fields) <> length(types) THEN 'wrong_field_count'
           WHEN NOT list_bool_and(list_transform(fields, lambda f, n: f IS NULL OR CASE types[n]
               WHEN 'i' THEN regexp_full_match(f, '-?\d+') AND try_cast(f AS BIGINT) IS NOT NULL
               WHEN 'f' THEN regexp_full_match(f, '-?\d+(\.\d+)?')
               WHEN 'd' THEN coalesce(strftime(try_cast(f AS DATE), '%Y-%m-%d') = f, false)
               WHEN 's' THEN coalesce(strftime(try_cast(f AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = f, false)
               ELSE true END)) THEN 'unreadable_value'
       END AS problem
FROM split
