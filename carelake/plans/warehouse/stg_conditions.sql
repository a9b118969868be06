SELECT patient_id: nullif(patient, ''), encounter_id: nullif(encounter, ''),
       snomed_code: nullif(code, ''), code_system: nullif(system, ''),
       condition_description: nullif(description, ''),
       condition_start_date: try_cast(regexp_extract(start_dt, '^\d{4}-\d\d-\d\d') AS date),
       condition_end_date: try_cast(regexp_extract(stop_dt, '^\d{4}-\d\d-\d\d') AS date),
       is_active: stop_dt IS NULL,
       _loaded_at, _source_file, _row_hash
FROM raw_conditions
