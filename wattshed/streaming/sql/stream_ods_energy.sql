-- uses: ods_energy_consumption
SELECT * EXCLUDE (raw_data, inserted_at, source) FROM ods_energy_consumption
