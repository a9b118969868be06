-- uses: fetched_reports
WITH pages AS (
    SELECT page_path,
           label: nullif(regexp_extract(quarter_label, '^(\d\d){1,2}[qQ][1-4]$'), ''),
           right('20' || lower(label), 6) AS quarter,
           start_date: quarter[:4] || ['0101', '0401', '0701', '1001'][quarter[6]::integer],
           end_date: quarter[:4] || ['0331', '0630', '0930', '1231'][quarter[6]::integer]
    FROM report_pages
)
SELECT quarter, start_date, end_date,
       page_count: count(DISTINCT page_path),
       report_count: count(record_no),
       in_quarter: count(*) FILTER (
           regexp_full_match(fda_dt, '\d{8}') AND fda_dt BETWEEN start_date AND end_date)
FROM pages LEFT JOIN fetched_reports ON _source_file = page_path
GROUP BY ALL
