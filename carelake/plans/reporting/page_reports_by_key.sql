-- uses: fct_adverse_events
SELECT report_id, fda_receive_date, row_number() OVER (ORDER BY report_id) AS position,
       page_no: (position + 499) // 500
FROM fct_adverse_events
WHERE fda_receive_date BETWEEN '2024-10-01' AND '2024-12-31'
