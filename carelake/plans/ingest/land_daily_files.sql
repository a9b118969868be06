SELECT source, run_date, row_count: count(*), value_chars: sum(characters)::bigint
FROM (
    SELECT source: 'payments', run_date: _loaded_at::date,
           characters: length(concat(*COLUMNS('^[a-z]')))
    FROM raw_payments
    UNION ALL
    SELECT 'reports', _loaded_at::date, length(concat(*COLUMNS('^[a-z]'))) FROM raw_reports
)
GROUP BY ALL
