-- uses: stg_conditions
SELECT patient_id, encounter_id, snomed_code, condition_description, is_active,
       _loaded_at, _source_file
FROM stg_conditions
WHERE patient_id IS NOT NULL AND patient_id NOT IN (SELECT id FROM raw_patients)
