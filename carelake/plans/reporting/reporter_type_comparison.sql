-- uses: fct_adverse_events
SELECT reporter_occupation, report_count: count(*), share: count(*) / sum(count(*)) OVER (),
       female_count: count(*) FILTER (patient_sex = 'F'),
       male_count: count(*) FILTER (patient_sex = 'M'),
       mean_age_years: avg(patient_age_years),
       age_known_share: count(patient_age_years) / count(*)
FROM fct_adverse_events
GROUP BY reporter_occupation
