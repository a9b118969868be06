-- uses: mart_patient_risk
SELECT patient_id, age_at_study_end,
       COLUMNS('^(comorbidity|total_condition|distinct_condition|polypharmacy)_')::integer,
       income_usd::double AS income_usd,
       healthcare_expenses_usd::double AS healthcare_expenses_usd,
       healthcare_expenses_usd::double / nullif(income_usd::double + 1, 0)
           AS expense_to_income_ratio
FROM mart_patient_risk
