-- uses: fct_provider_payments
WITH RECURSIVE quarters AS (
    SELECT paying_manufacturer, recipient_npi, day: date_trunc('quarter', payment_date),
           total: sum(payment_amount_usd)
    FROM fct_provider_payments
    WHERE paying_manufacturer <> '' AND recipient_npi <> ''
    GROUP BY ALL
),
runs AS (
    SELECT paying_manufacturer, recipient_npi, first_day: day, last_day: day, totals: [total]
    FROM quarters
    UNION ALL
    SELECT paying_manufacturer, recipient_npi, first_day, day, list_append(totals, total)
    FROM runs JOIN quarters USING (paying_manufacturer, recipient_npi)
    WHERE day = last_day + INTERVAL 3 MONTH AND total > totals[-1]
)
SELECT paying_manufacturer, recipient_npi,
       start_year: year(first_day)::integer, start_quarter: quarter(first_day)::integer,
       quarter_count: len(totals)::integer,
       first_usd: totals[1], last_usd: totals[-1], total_usd: list_sum(totals)
FROM runs
WHERE len(totals) >= 3
QUALIFY last_day = max(last_day) OVER (PARTITION BY paying_manufacturer, recipient_npi, first_day)
    AND first_day = min(first_day) OVER (PARTITION BY paying_manufacturer, recipient_npi, last_day)
