FROM (
    SELECT * EXCLUDE (first_load, copies), first_load.*, copies
    FROM (
        SELECT COLUMNS('^[a-z]'),
               first_load: first({time: _loaded_at, file: _source_file, hash: _row_hash}
                                 ORDER BY _loaded_at, _source_file, _row_hash),
               copies: count(*)
        FROM raw_payments
        GROUP BY ALL
    )
) AS distinct_payments (
    record_id, covered_recipient_type, covered_recipient_npi, physician_profile_id,
    physician_first_name, physician_last_name, recipient_state, recipient_country,
    submitting_manufacturer, paying_manufacturer, payment_amount_usd, date_of_payment,
    payment_count, payment_form, payment_nature, program_year,
    _loaded_at, _source_file, _row_hash, copies
)
