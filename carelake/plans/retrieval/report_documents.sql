-- uses: fct_adverse_events
WITH described AS (
    SELECT *, age: trunc(patient_age_years)::bigint,
           sex: MAP {'M': 'male', 'F': 'female'}[patient_sex]
    FROM fct_adverse_events
)
SELECT report_id,
       concat('Adverse event reported for a ', age || '-year-old ', sex || ' ', 'patient',
              if(age IS NULL, ' of unknown age', ''),
              if(age IS NULL AND sex IS NULL, ' and sex', ''), '.',
              ' Age group: ' || age_group || '.',
              ' Event occurred in ' || occurrence_country || '.',
              ' Report submitted from ' || reporter_country || '.',
              ' Reported by a ' || reporter_occupation || '.',
              CASE is_initial_report
                  WHEN true THEN ' This is a initial report.'
                  WHEN false THEN ' This is a follow-up report.'
                  ELSE ' Whether this is an initial or follow-up report is not known.' END,
              ' Reported in Q' || report_quarter || ' ' || report_year || '.') AS text,
       report_year, report_quarter, reporter_country, is_initial_report
FROM described
