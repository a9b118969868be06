-- uses: csv_records
WITH files AS (
    SELECT file_path, file.folder, first_run: if(landed_at < '2024-11-01', 1, 2),
           good: count(*) FILTER (field_count = expected_fields),
           bad: count(*) FILTER (field_count <> expected_fields)
    FROM landed_csv AS file LEFT JOIN csv_records ON path = file_path
    WHERE file.folder IN ('payments', 'reports')
    GROUP BY ALL
)
SELECT run_no: first_run, file_path, folder,
       status: if(bad = 0, 'LOADED', if(good = 0, 'LOAD_FAILED', 'PARTIALLY_LOADED')),
       rows_loaded: good, errors_seen: bad
FROM files
UNION ALL
SELECT 2, file_path, folder, 'LOAD_SKIPPED', 0, 0 FROM files WHERE first_run = 1
