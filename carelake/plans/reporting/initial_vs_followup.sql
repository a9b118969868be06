-- uses: fct_adverse_events
SELECT report_kind, report_count: count(report_id)
FROM (VALUES ('initial', true), ('follow-up', false), ('unknown', NULL)) AS k (report_kind, flag)
LEFT JOIN fct_adverse_events ON is_initial_report IS NOT DISTINCT FROM flag
GROUP BY ALL
