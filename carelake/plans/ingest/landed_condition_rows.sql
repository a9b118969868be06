-- The loaded rows, without the time of the load.
-- uses: csv_records
WITH good AS (
    SELECT path, v: [fields[list_position(header, name)] FOR name IN [
        'start', 'stop', 'patient', 'encounter', 'code', 'system', 'description']]
    FROM csv_records
    WHERE folder = 'conditions' AND field_count = expected_fields
)
SELECT v[1] AS start_dt, v[2] AS stop_dt, v[3] AS patient, v[4] AS encounter, v[5] AS code,
       v[6] AS system, v[7] AS description,
       _source_file: path,
       _row_hash: md5(array_to_string([coalesce(value, 'nan') FOR value IN v], '|'))
FROM good
