-- uses: fct_provider_payments
WITH sorted AS (
    SELECT amounts: list(payment_amount_usd ORDER BY payment_amount_usd),
           hundredths: 95 * (count(*) - 1)
    FROM fct_provider_payments
), cutoff AS (
    SELECT below: amounts[hundredths // 100 + 1]::decimal(24, 2),
           above: coalesce(amounts[hundredths // 100 + 2], below),
           usd: (below + (above - below) * (hundredths % 100)::integer * 0.01)::decimal(22, 4)
    FROM sorted
)
SELECT *, margin_usd: (cutoff_usd - payment_amount_usd)::decimal(22, 4),
       anomaly_flag: (payment_amount_usd > cutoff_usd)::integer
FROM (
    SELECT payment_id, payment_amount_usd, cutoff_usd: (SELECT usd FROM cutoff)
    FROM fct_provider_payments
)
