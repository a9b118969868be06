-- uses: fct_adverse_events
SELECT reporter_country, report_count: count(*),
       female_count: count(*) FILTER (patient_sex = 'F'),
       male_count: count(*) FILTER (patient_sex = 'M'),
       mean_age_years: avg(patient_age_years),
       physician_share: count(*) FILTER (reporter_occupation = 'physician') / count(*)
FROM fct_adverse_events
WHERE reporter_country IN (
    'AT', 'BE', 'BG', 'CH', 'CY', 'CZ', 'DE', 'DK', 'EE', 'ES', 'FI', 'FR', 'GB', 'GR', 'HR', 'HU',
    'IE', 'IS', 'IT', 'LT', 'LU', 'LV', 'MT', 'NL', 'NO', 'PL', 'PT', 'RO', 'SE', 'SI', 'SK')
GROUP BY ALL
