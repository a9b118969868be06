-- uses: fetched_reports
WITH pages AS (
    SELECT page_path, is_readable: json_type(try_cast(body AS json), '$.results') = 'ARRAY'
    FROM report_pages
)
SELECT page_path, status: if(is_readable, 'LOADED', 'LOAD_FAILED'),
       rows_loaded: count(record_no),
       rows_without_id: count(record_no) - count(nullif(primaryid, '')),
       distinct_reports: count(DISTINCT nullif(primaryid, ''))
FROM pages LEFT JOIN fetched_reports ON _source_file = page_path
GROUP BY ALL
