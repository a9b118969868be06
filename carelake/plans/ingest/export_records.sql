-- The good records of the payment exports, as source columns.
-- uses: csv_records
WITH good AS (
    SELECT path, record_no, v: [fields[list_position(header, name)] FOR name IN [
        'record_id', 'covered_recipient_type', 'covered_recipient_npi', 'physician_profile_id',
        'physician_first_name', 'physician_last_name', 'recipient_state', 'recipient_country',
        'submitting_applicable_manufacturer_or_applicable_gpo_name',
        'applicable_manufacturer_or_applicable_gpo_making_payment_name',
        'total_amount_of_payment_usdollars', 'date_of_payment',
        'number_of_payments_included_in_total_amount', 'form_of_payment_or_transfer_of_value',
        'nature_of_payment_or_transfer_of_value', 'program_year']]
    FROM csv_records
    WHERE folder IS NULL AND field_count = expected_fields
)
SELECT download_url: path,
       record_no: row_number() OVER (PARTITION BY path ORDER BY record_no)::integer,
       v[1] AS record_id, v[2] AS covered_recipient_type, v[3] AS covered_recipient_npi,
       v[4] AS physician_profile_id, v[5] AS physician_first_name, v[6] AS physician_last_name,
       v[7] AS recipient_state, v[8] AS recipient_country, v[9] AS submitting_manufacturer,
       v[10] AS paying_manufacturer, v[11] AS payment_amount_usd, v[12] AS date_of_payment,
       v[13] AS payment_count, v[14] AS payment_form, v[15] AS payment_nature,
       v[16] AS program_year,
       _row_hash: md5(array_to_string([coalesce(value, 'nan') FOR value IN v], '|'))
FROM good
