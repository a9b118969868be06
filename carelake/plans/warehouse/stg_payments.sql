-- uses: number_pattern
SELECT record_id,
       nullif(covered_recipient_type, '') AS recipient_type,
       nullif(covered_recipient_npi, '') AS recipient_npi,
       nullif(COLUMNS('^(physician_.*|recipient_state|recipient_country)$'), '') AS '\1',
       nullif(COLUMNS('^submitting_applicable_'), '') AS submitting_manufacturer,
       nullif(COLUMNS('_making_payment_name$'), '') AS paying_manufacturer,
       try_cast(regexp_extract(total_amount_of_payment_usdollars, number, 1) AS decimal(18, 2))
           AS payment_amount_usd,
       try_strptime(regexp_extract(date_of_payment, '^\d\d?/\d\d?/\d{4}$'), '%m/%d/%Y')::date
           AS payment_date,
       try_cast(try_cast(regexp_extract(number_of_payments_included_in_total_amount, number, 1)
           AS decimal(18, 0)) AS integer) AS payment_count,
       nullif(form_of_payment_or_transfer_of_value, '') AS payment_form,
       nullif(nature_of_payment_or_transfer_of_value, '') AS payment_nature,
       try_cast(try_cast(regexp_extract(program_year, number, 1) AS decimal(18, 0)) AS integer)
           AS program_year,
       _loaded_at, _source_file, _row_hash
FROM (SELECT *, (FROM number_pattern) AS number FROM raw_payments)
