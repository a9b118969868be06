-- uses: csv_records
SELECT file_path: path, record_no, expected_fields, field_count,
       reason: if(field_count < expected_fields, 'too_few_fields', 'too_many_fields'), record_text
FROM csv_records
WHERE folder IS NOT NULL AND field_count <> expected_fields
