-- The loaded rows, without the time of the load.
-- uses: fetched_reports
SELECT * EXCLUDE (fetched_at, record_no)
FROM fetched_reports
WHERE regexp_full_match(fda_dt, '\d{8}') AND fda_dt BETWEEN '20241001' AND '20241231'
