-- uses: number_pattern
WITH amounts AS (
    SELECT payment_nature: nature_of_payment_or_transfer_of_value,
           amount: try_cast(
               regexp_extract(total_amount_of_payment_usdollars, (FROM number_pattern), 1)
               AS decimal(38, 18))
    FROM raw_payments
)
SELECT payment_nature, payment_count: count(*),
       total_usd: round(sum(amount) FILTER (abs(amount) < 10000000000000000), 2)::decimal(38, 2)
FROM amounts
GROUP BY ALL
