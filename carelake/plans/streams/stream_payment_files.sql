-- uses: landed_payment_rows, number_pattern
WITH typed AS (
    SELECT * REPLACE (
               try_cast(regexp_extract(payment_amount_usd, number, 1) AS decimal(18, 2))
                   AS payment_amount_usd,
               try_cast(try_cast(regexp_extract(payment_count, number, 1) AS decimal(18, 0))
                   AS integer) AS payment_count,
               try_cast(try_cast(regexp_extract(program_year, number, 1) AS decimal(18, 0))
                   AS integer) AS program_year),
           try_strptime(regexp_extract(date_of_payment, '^\d\d?/\d\d?/\d{4}$'), '%m/%d/%Y')::date
               AS payment_date
    FROM (SELECT *, (FROM number_pattern) AS number FROM landed_payment_rows)
)
SELECT payment_id: record_id, recipient_npi: covered_recipient_npi, COLUMNS('^physician_'),
       recipient_type: covered_recipient_type, recipient_state, recipient_country,
       is_foreign_recipient: recipient_country <> 'United States',
       paying_manufacturer, submitting_manufacturer, payment_nature, payment_form,
       payment_amount_usd, payment_date, payment_count, program_year,
       payment_year: year(payment_date)::integer, payment_quarter: quarter(payment_date)::integer,
       _loaded_at: landed_at, _source_file
FROM typed JOIN landed_csv ON file_path = _source_file
WHERE COLUMNS(['record_id', 'payment_amount_usd', 'payment_date']) IS NOT NULL
