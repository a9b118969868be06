-- uses: export_records
SELECT * EXCLUDE (_row_hash) FROM export_records WHERE record_no <= 5
