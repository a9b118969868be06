-- uses: fct_provider_payments
SELECT row_number() OVER (ORDER BY mean_payment_usd DESC, recipient_state)::integer AS position, *
FROM (
    SELECT recipient_state, payment_rows: count(*), mean_payment_usd: avg(payment_amount_usd)
    FROM fct_provider_payments
    WHERE recipient_state IS NOT NULL
    GROUP BY ALL
)
QUALIFY position <= 5
