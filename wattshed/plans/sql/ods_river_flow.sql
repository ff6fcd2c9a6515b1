-- uses: raw_river_flow
SELECT * RENAME (loaded_at AS processed_at)
FROM raw_river_flow
WHERE ges_name IS NOT NULL AND river_name IS NOT NULL
