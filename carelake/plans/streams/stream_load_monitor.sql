-- uses: stg_payments
SELECT load_date: _loaded_at::date,
       row_count: count(*),
       null_id_rows: count(*) - count(record_id),
       bad_amount_rows: count(*) - count(payment_amount_usd),
       bad_date_rows: count(*) - count(payment_date),
       dropped_rows: count(*) - count(record_id || payment_amount_usd || payment_date),
       null_hash_rows: count(*) - count(_row_hash)
FROM stg_payments
GROUP BY ALL
