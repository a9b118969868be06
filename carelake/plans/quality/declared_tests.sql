-- The 24 data tests, and the values that each accepted-values test allows.
SELECT model, column_name, unnest(tests) AS test, accepted
FROM (VALUES
    ('stg_payments', 'record_id', ['not_null', 'unique'], NULL),
    ('stg_reports', 'report_id', ['not_null', 'unique'], NULL),
    ('stg_patients', 'patient_id', ['not_null', 'unique'], NULL),
    ('stg_conditions', 'patient_id', ['not_null', 'relationships'], NULL),
    ('fct_provider_payments', 'payment_id', ['not_null', 'unique'], NULL),
    ('fct_provider_payments', 'payment_amount_usd', ['not_null'], NULL),
    ('fct_provider_payments', 'payment_date', ['not_null'], NULL),
    ('fct_provider_payments', 'paying_manufacturer', ['not_null'], NULL),
    ('fct_adverse_events', 'report_id', ['not_null', 'unique'], NULL),
    ('fct_adverse_events', 'initial_or_followup', ['accepted_values'], ['I', 'F']),
    ('fct_adverse_events', 'patient_sex', ['accepted_values'], ['M', 'F', 'U']),
    ('fct_adverse_events', 'reporter_occupation', ['accepted_values'],
     ['physician', 'pharmacist', 'other health professional', 'lawyer',
      'consumer or non-health professional', 'other']),
    ('mart_patient_risk', 'patient_id', ['not_null', 'unique'], NULL),
    ('mart_patient_risk', 'risk_tier', ['not_null', 'accepted_values'], ['high', 'medium', 'low']),
    ('mart_patient_risk', 'comorbidity_score', ['not_null'], NULL),
    ('mart_patient_risk', 'polypharmacy_flag', ['not_null'], NULL)
) AS tested (model, column_name, tests, accepted)
