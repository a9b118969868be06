-- uses: stg_payments, typed_reports, stg_patients, stg_conditions
WITH filled AS (
    SELECT model: 'stg_payments', counts: to_json(c)
    FROM (SELECT count(nullif(COLUMNS('^([a-z].*)'), '')) AS '\1' FROM raw_payments) AS c
    UNION ALL SELECT 'stg_reports', to_json(c)
    FROM (SELECT count(nullif(COLUMNS('^([a-z].*)'), '')) AS '\1' FROM raw_reports) AS c
    UNION ALL SELECT 'stg_patients', to_json(c)
    FROM (SELECT count(nullif(COLUMNS('^([a-z].*)'), '')) AS '\1' FROM raw_patients) AS c
    UNION ALL SELECT 'stg_conditions', to_json(c)
    FROM (SELECT count(nullif(COLUMNS('^([a-z].*)'), '')) AS '\1' FROM raw_conditions) AS c
), kept AS (
    SELECT model: 'stg_payments', counts: to_json(c)
    FROM (SELECT count(COLUMNS(*)) FROM stg_payments) AS c
    UNION ALL SELECT 'stg_reports', to_json(c)
    FROM (SELECT count(COLUMNS(*)) FROM typed_reports) AS c
    UNION ALL SELECT 'stg_patients', to_json(c)
    FROM (SELECT count(COLUMNS(*)) FROM stg_patients) AS c
    UNION ALL SELECT 'stg_conditions', to_json(c)
    FROM (SELECT count(COLUMNS(*)) FROM stg_conditions) AS c
), conversions (model, column_name, source, counted_as) AS (VALUES
    ('stg_payments', 'payment_amount_usd', 'total_amount_of_payment_usdollars', NULL),
    ('stg_payments', 'payment_date', 'date_of_payment', NULL),
    ('stg_payments', 'payment_count', 'number_of_payments_included_in_total_amount', NULL),
    ('stg_payments', 'program_year', 'program_year', NULL),
    ('stg_reports', 'event_date', 'event_dt', NULL),
    ('stg_reports', 'report_date', 'rept_dt', 'rept_date'),
    ('stg_reports', 'fda_receive_date', 'fda_dt', 'fda_date'),
    ('stg_reports', 'initial_fda_receive_date', 'init_fda_dt', 'init_fda_date'),
    ('stg_reports', 'manufacturer_receive_date', 'mfr_dt', 'mfr_date'),
    ('stg_reports', 'patient_age_raw', 'age', 'age_value'),
    ('stg_reports', 'patient_age_years', 'age', 'age_years'),
    ('stg_reports', 'patient_sex', 'sex', 'sex_label'),
    ('stg_reports', 'patient_weight_raw', 'wt', 'weight_value'),
    ('stg_reports', 'reporter_occupation', 'occp_cod', 'occupation_label'),
    ('stg_patients', 'birth_date', 'birthdate', NULL),
    ('stg_patients', 'death_date', 'deathdate', NULL),
    ('stg_patients', 'latitude', 'lat', NULL),
    ('stg_patients', 'longitude', 'lon', NULL),
    ('stg_patients', 'healthcare_expenses_usd', 'healthcare_expenses', NULL),
    ('stg_patients', 'healthcare_coverage_usd', 'healthcare_coverage', NULL),
    ('stg_patients', 'income_usd', 'income', NULL),
    ('stg_conditions', 'condition_start_date', 'start_dt', NULL),
    ('stg_conditions', 'condition_end_date', 'stop_dt', NULL)
)
SELECT model, column_name,
       raw_filled: (filled.counts ->> source)::bigint,
       lost: raw_filled - (kept.counts ->> coalesce(counted_as, column_name))::bigint,
       lost_share: lost / nullif(raw_filled, 0)
FROM conversions JOIN filled USING (model) JOIN kept USING (model)
