WITH payments AS (
    SELECT row_count: count(*),
           sum((COLUMNS('^(record_id|total_.*|date_of_.*|.*_npi|nature_.*)$') IS NULL)::integer)
               ::bigint AS 'null_\1'
    FROM raw_payments
), reports AS (
    SELECT row_count: count(*),
           sum((COLUMNS('^(primaryid|caseid|event_dt|sex|age|occr_country)$') IS NULL)::integer)
               ::bigint AS 'null_\1'
    FROM raw_reports
)
SELECT table_name: 'raw_payments', metric, value
FROM payments UNPIVOT INCLUDE NULLS (value FOR metric IN (COLUMNS(*)))
UNION ALL
SELECT 'raw_reports', metric, value
FROM reports UNPIVOT INCLUDE NULLS (value FOR metric IN (COLUMNS(*)))
UNION ALL SELECT 'raw_patients', 'row_count', count(*) FROM raw_patients
UNION ALL SELECT 'raw_conditions', 'row_count', count(*) FROM raw_conditions
