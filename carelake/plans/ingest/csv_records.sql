-- The records after the header of every CSV file, landed or exported. Pieces between separators
-- belong together as long as an odd number of quotes precedes them.
WITH files AS (
    SELECT path: file_path, folder, content FROM landed_csv
    UNION ALL
    SELECT download_url, NULL, array_to_string(
        [chr(('0x' || byte)::integer) FOR byte IN regexp_extract_all(hex(content), '..')], '')
    FROM payment_exports
), lines AS (
    SELECT path, folder, line, line_no,
           is_whole: sum(len(line) - len(replace(line, '"', '')))
               OVER (PARTITION BY path, folder ORDER BY line_no) % 2 = 0
    FROM files, unnest(string_split(content, chr(10))) WITH ORDINALITY AS split (line, line_no)
), texts AS (
    SELECT path, folder, lines_left, record_text: regexp_replace(
        string_agg(line, chr(10) ORDER BY line_no), '\r$', '')
    FROM (
        SELECT *, lines_left: count(*) FILTER (is_whole)
            OVER (PARTITION BY path, folder ORDER BY line_no DESC)
        FROM lines
    )
    GROUP BY ALL
), records AS (
    SELECT path, folder, record_text,
           record_no: row_number() OVER (PARTITION BY path, folder ORDER BY lines_left DESC) - 1,
           fields: [
               nullif(if(field[1] = '"', replace(field[2:-2], '""', '"'), field), '')
               FOR field IN regexp_extract_all(record_text || ',', '((?:"[^"]*"|[^",])*),', 1)]
    FROM texts
    WHERE record_text <> ''
)
SELECT record.*,
       header: [lower(trim(name)) FOR name IN head.fields],
       field_count: len(record.fields)::integer,
       expected_fields: if(record.folder = 'payments', 16, len(head.fields))::integer
FROM records AS record
JOIN records AS head
  ON head.path = record.path AND head.folder IS NOT DISTINCT FROM record.folder
WHERE head.record_no = 0 AND record.record_no > 0
