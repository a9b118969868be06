-- uses: stg_payments
SELECT payment_id: record_id, recipient_npi, COLUMNS('^physician_'), recipient_type,
       recipient_state, recipient_country,
       is_foreign_recipient: recipient_country <> 'United States',
       paying_manufacturer, submitting_manufacturer, payment_nature, payment_form,
       payment_amount_usd, payment_date, payment_count, program_year,
       payment_year: year(payment_date)::integer, payment_quarter: quarter(payment_date)::integer,
       _loaded_at, _source_file
FROM stg_payments
WHERE COLUMNS(['record_id', 'payment_amount_usd', 'payment_date']) IS NOT NULL
