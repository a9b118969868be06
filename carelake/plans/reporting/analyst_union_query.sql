-- uses: fct_provider_payments, mart_patient_risk
FROM (
    SELECT state: recipient_state FROM fct_provider_payments
    UNION SELECT state FROM mart_patient_risk WHERE risk_tier = 'high'
)
WHERE state IS NOT NULL
ORDER BY state
LIMIT 100
