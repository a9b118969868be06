-- uses: fct_adverse_events
WITH counts AS (
    SELECT report_year, report_quarter, report_count: count(*) FROM fct_adverse_events GROUP BY ALL
), dated AS (
    SELECT report_count FROM counts WHERE report_year IS NOT NULL
)
SELECT *,
       is_busiest: report_year IS NOT NULL AND report_count >= ALL (FROM dated),
       is_quietest: report_year IS NOT NULL AND report_count <= ALL (FROM dated)
FROM counts
