-- The loaded rows, without the time of the load.
-- uses: export_records, resolve_download_urls
SELECT record.* EXCLUDE (download_url, record_no, _row_hash), _source_file: dataset_id, _row_hash
FROM export_records AS record JOIN resolve_download_urls USING (download_url)
