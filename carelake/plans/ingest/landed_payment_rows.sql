-- The loaded rows, without the time of the load.
-- uses: csv_records
SELECT v[1] AS record_id, v[2] AS covered_recipient_type, v[3] AS covered_recipient_npi,
       v[4] AS physician_profile_id, v[5] AS physician_first_name, v[6] AS physician_last_name,
       v[7] AS recipient_state, v[8] AS recipient_country, v[9] AS submitting_manufacturer,
       v[10] AS paying_manufacturer, v[11] AS payment_amount_usd, v[12] AS date_of_payment,
       v[13] AS payment_count, v[14] AS payment_form, v[15] AS payment_nature,
       v[16] AS program_year,
       _source_file: path,
       _row_hash: md5(array_to_string([coalesce(value, 'nan') FOR value IN v], '|'))
FROM (SELECT path, v: fields FROM csv_records WHERE folder = 'payments' AND field_count = 16)
