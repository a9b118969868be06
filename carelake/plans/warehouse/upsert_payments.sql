-- uses: fct_provider_payments
SELECT DISTINCT ON (payment_id) *
FROM fct_provider_payments
ORDER BY _loaded_at DESC, payment_amount_usd DESC, COLUMNS(*)
