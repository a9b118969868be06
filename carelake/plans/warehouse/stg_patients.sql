-- uses: number_pattern
WITH filled AS (
    SELECT id AS patient_id, nullif(COLUMNS('^([a-z].*)$'), '') AS '\1', COLUMNS('^_'),
           (FROM number_pattern) AS number
    FROM raw_patients
)
SELECT patient_id, name_prefix: prefix, first_name: first, last_name: last, name_suffix: suffix,
       maiden_name: maiden, ssn, drivers_license: drivers, passport_number: passport,
       try_cast(regexp_extract(COLUMNS('^(birth|death)date$'), '^\d{4}-\d\d-\d\d') AS date)
           AS '\1_date',
       marital_status: marital, race, ethnicity, gender, birthplace, address, city, state, county,
       zip,
       latitude: try_cast(regexp_extract(lat, number, 1) AS double),
       longitude: try_cast(regexp_extract(lon, number, 1) AS double),
       try_cast(regexp_extract(COLUMNS('^(healthcare_.*|income)$'), number, 1) AS decimal(18, 2))
           AS '\1_usd',
       _loaded_at, _source_file, _row_hash
FROM filled
