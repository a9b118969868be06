-- uses: mart_patient_risk
SELECT patient_id, comorbidity_score, total_condition_count, distinct_condition_types,
       polypharmacy_flag, risk_tier
FROM mart_patient_risk
