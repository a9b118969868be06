-- The loaded rows, without the time of the load.
-- uses: csv_records
WITH good AS (
    SELECT path, v: [fields[list_position(header, name)] FOR name IN [
        'id', 'birthdate', 'deathdate', 'ssn', 'drivers', 'passport', 'prefix', 'first', 'last',
        'suffix', 'maiden', 'marital', 'race', 'ethnicity', 'gender', 'birthplace', 'address',
        'city', 'state', 'county', 'fips', 'zip', 'lat', 'lon', 'healthcare_expenses',
        'healthcare_coverage', 'income']]
    FROM csv_records
    WHERE folder = 'patients' AND field_count = expected_fields
)
SELECT v[1] AS id, v[2] AS birthdate, v[3] AS deathdate, v[4] AS ssn, v[5] AS drivers,
       v[6] AS passport, v[7] AS prefix, v[8] AS first, v[9] AS last, v[10] AS suffix,
       v[11] AS maiden, v[12] AS marital, v[13] AS race, v[14] AS ethnicity, v[15] AS gender,
       v[16] AS birthplace, v[17] AS address, v[18] AS city, v[19] AS state, v[20] AS county,
       v[21] AS fips, v[22] AS zip, v[23] AS lat, v[24] AS lon, v[25] AS healthcare_expenses,
       v[26] AS healthcare_coverage, v[27] AS income,
       _source_file: path,
       _row_hash: md5(array_to_string([coalesce(value, 'nan') FOR value IN v], '|'))
FROM good
