-- uses: build_feature_table
SELECT *, was_refreshed: patient_id IN (
    SELECT patient FROM raw_conditions WHERE _loaded_at >= '2024-12-01' AND patient <> '')
FROM build_feature_table
