-- uses: fct_adverse_events
SELECT CASE WHEN patient_age_years > 80 THEN 'over_80'
            WHEN patient_age_years >= 18 THEN 'adult'
            WHEN patient_age_years < 18 THEN 'child'
            ELSE 'unknown' END AS age_band,
       patient_sex, report_count: count(*), share: count(*) / sum(count(*)) OVER ()
FROM fct_adverse_events
GROUP BY age_band, patient_sex
