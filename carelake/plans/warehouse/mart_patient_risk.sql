-- uses: stg_patients, stg_conditions
SELECT patient_id, first_name, last_name, birth_date, death_date,
       is_deceased: death_date IS NOT NULL,
       age_at_study_end: (coalesce(year(death_date), 2025) - year(birth_date))::integer,
       gender, race, ethnicity, marital_status, state, zip, income_usd, COLUMNS('^healthcare_'),
       counts.*,
       polypharmacy_flag: comorbidity_score >= 5,
       risk_tier: if(comorbidity_score < 2, 'low', if(comorbidity_score < 5, 'medium', 'high')),
       _loaded_at, _source_file
FROM stg_patients AS patient,
     LATERAL (
         SELECT comorbidity_score: count(*) FILTER (is_active),
                total_condition_count: count(*),
                distinct_condition_types: count(DISTINCT snomed_code)
         FROM stg_conditions
         WHERE patient_id = patient.patient_id
     ) AS counts
