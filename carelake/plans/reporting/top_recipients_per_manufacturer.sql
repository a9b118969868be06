-- uses: fct_provider_payments
SELECT paying_manufacturer,
       row_number() OVER (PARTITION BY paying_manufacturer ORDER BY total_usd DESC, recipient_npi)
           ::integer AS position,
       recipient_npi, payment_rows, total_usd
FROM (
    SELECT paying_manufacturer, recipient_npi,
           payment_rows: count(*), total_usd: sum(payment_amount_usd)
    FROM fct_provider_payments
    WHERE paying_manufacturer IS NOT NULL AND recipient_npi IS NOT NULL
    GROUP BY ALL
)
QUALIFY position <= 5
