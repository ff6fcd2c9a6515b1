-- uses: catalogue_states
SELECT DISTINCT ON (device_id) * EXCLUDE (run), run AS load_run, 'devices_current' AS model_name
FROM catalogue_states s
WHERE updated_at > (SELECT ifnull(max(updated_at), '-infinity') FROM catalogue_states WHERE run < s.run)
ORDER BY run DESC
