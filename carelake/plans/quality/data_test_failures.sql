-- uses: declared_tests, stg_payments, stg_reports, stg_patients, stg_conditions
-- uses: fct_provider_payments, fct_adverse_events, mart_patient_risk
WITH model_rows AS (
    SELECT model: 'stg_payments', fields: to_json(m) FROM stg_payments AS m
    UNION ALL SELECT 'stg_reports', to_json(m) FROM stg_reports AS m
    UNION ALL SELECT 'stg_patients', to_json(m) FROM stg_patients AS m
    UNION ALL SELECT 'stg_conditions', to_json(m) FROM stg_conditions AS m
    UNION ALL SELECT 'fct_provider_payments', to_json(m) FROM fct_provider_payments AS m
    UNION ALL SELECT 'fct_adverse_events', to_json(m) FROM fct_adverse_events AS m
    UNION ALL SELECT 'mart_patient_risk', to_json(m) FROM mart_patient_risk AS m
), counted AS (
    SELECT model, column_name, test, accepted, value: fields ->> column_name, row_count: count(*)
    FROM model_rows JOIN declared_tests USING (model)
    GROUP BY ALL
)
SELECT * EXCLUDE (accepted)
FROM counted
WHERE CASE
    WHEN value IS NULL THEN test = 'not_null'
    WHEN test = 'unique' THEN row_count > 1
    WHEN test = 'accepted_values' THEN NOT list_contains(accepted, value)
    WHEN test = 'relationships' THEN value NOT IN (SELECT id FROM raw_patients)
END
