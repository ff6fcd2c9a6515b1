-- uses: catalogue_states
SELECT device_id, updated_at AS valid_from,
       lead(updated_at) OVER (PARTITION BY device_id ORDER BY updated_at) AS valid_to,
       * EXCLUDE (device_id, updated_at, run), run AS snapshot_run
FROM (SELECT DISTINCT ON (device_id, updated_at) * FROM catalogue_states ORDER BY run)
