SELECT *, TIMESTAMP '2025-03-20' AS inserted_at, 'raw_data' AS source,
       if(country = 'Russia', 'domestic', 'international') AS location_type,
       if(region IN ('North', 'South', 'East', 'West', 'Central'), 'main_region', 'other_region')
           AS region_category,
       coalesce(MAP {'Europe/Moscow': 3, 'Europe/Kaliningrad': 2, 'Asia/Vladivostok': 10}[timezone], 0)
           AS timezone_offset_hours
FROM locations_raw
WHERE COLUMNS(* EXCLUDE (address, raw_data)) IS NOT NULL AND abs(latitude) <= 90 AND abs(longitude) <= 180
