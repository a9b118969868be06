WITH lineage AS (
    SELECT table_name: 'raw_payments', COLUMNS('^_') FROM raw_payments
    UNION ALL SELECT 'raw_reports', COLUMNS('^_') FROM raw_reports
    UNION ALL SELECT 'raw_patients', COLUMNS('^_') FROM raw_patients
    UNION ALL SELECT 'raw_conditions', COLUMNS('^_') FROM raw_conditions
)
SELECT table_name,
       null_hashes: nullif(count(_loaded_at), 0) - count(_row_hash),
       distinct_source_files: count(DISTINCT _source_file),
       earliest_load: min(_loaded_at),
       latest_load: max(_loaded_at)
FROM unnest(['raw_payments', 'raw_reports', 'raw_patients', 'raw_conditions']) AS raw (table_name)
LEFT JOIN lineage USING (table_name)
GROUP BY ALL
