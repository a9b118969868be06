WITH raw_rows (table_name, stored, source_values) AS (
    SELECT 'raw_payments', _row_hash, list_value(*COLUMNS('^[a-z]')) FROM raw_payments
    UNION ALL SELECT 'raw_reports', _row_hash, list_value(*COLUMNS('^[a-z]')) FROM raw_reports
    UNION ALL SELECT 'raw_patients', _row_hash, list_value(*COLUMNS('^[a-z]')) FROM raw_patients
    UNION ALL SELECT 'raw_conditions', _row_hash, list_value(*COLUMNS('^[a-z]')) FROM raw_conditions
), tables (table_name, null_token) AS (
    VALUES ('raw_payments', 'nan'), ('raw_reports', 'None'),
           ('raw_patients', 'nan'), ('raw_conditions', 'nan')
)
SELECT table_name,
       row_count: count(source_values),
       missing_hashes: count(source_values) - count(stored),
       wrong_hashes: count(*) FILTER (stored <> md5(
           array_to_string([coalesce(value, null_token) FOR value IN source_values], '|')))
FROM tables LEFT JOIN raw_rows USING (table_name)
GROUP BY table_name
