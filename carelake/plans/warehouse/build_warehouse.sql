-- uses: stg_reports, fct_provider_payments, fct_adverse_events
FROM (VALUES
    ('stg_payments', 'staging', (SELECT count(*) FROM raw_payments)),
    ('stg_reports', 'staging', (SELECT count(*) FROM stg_reports)),
    ('stg_patients', 'staging', (SELECT count(*) FROM raw_patients)),
    ('stg_conditions', 'staging', (SELECT count(*) FROM raw_conditions)),
    ('fct_provider_payments', 'marts', (SELECT count(*) FROM fct_provider_payments)),
    ('fct_adverse_events', 'marts', (SELECT count(*) FROM fct_adverse_events)),
    ('mart_patient_risk', 'marts', (SELECT count(*) FROM raw_patients)),
    ('rpt_provider_payments', 'reporting', (SELECT count(*) FROM fct_provider_payments)),
    ('rpt_adverse_events', 'reporting', (SELECT count(*) FROM fct_adverse_events)),
    ('rpt_patient_risk', 'reporting', (SELECT count(*) FROM raw_patients))
) AS models (model, layer, row_count)
