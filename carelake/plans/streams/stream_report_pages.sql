-- uses: fetched_reports
SELECT DISTINCT ON (primaryid) * EXCLUDE (record_no, _row_hash) RENAME (fetched_at AS _loaded_at)
FROM fetched_reports
WHERE primaryid <> ''
ORDER BY fetched_at, _source_file, record_no
