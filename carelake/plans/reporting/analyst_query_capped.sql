-- uses: fct_provider_payments
WITH recipients AS (
    SELECT recipient_npi, payment_rows: count(*), total_usd: sum(payment_amount_usd)
    FROM fct_provider_payments
    WHERE recipient_npi IS NOT NULL
    GROUP BY ALL
)
(SELECT request: 'no_limit', * FROM recipients ORDER BY total_usd DESC, recipient_npi LIMIT 100)
UNION ALL
(SELECT 'limit_500', * FROM recipients ORDER BY total_usd DESC, recipient_npi LIMIT 100)
UNION ALL
(SELECT 'limit_10', * FROM recipients ORDER BY total_usd DESC, recipient_npi LIMIT 10)
