-- uses: mart_patient_risk
SELECT risk_tier, is_deceased, patient_count: count(*), mean_age: avg(age_at_study_end),
       mean_comorbidity_score: avg(comorbidity_score),
       mean_expenses_usd: avg(healthcare_expenses_usd)
FROM mart_patient_risk
GROUP BY ALL
