-- uses: fct_provider_payments
SELECT paying_manufacturer, payment_year, payment_quarter, payment_rows: count(*),
       total_usd: sum(payment_amount_usd),
       foreign_usd: coalesce(sum(payment_amount_usd) FILTER (is_foreign_recipient), 0),
       recipient_count: count(DISTINCT recipient_npi)
FROM fct_provider_payments
GROUP BY ALL
