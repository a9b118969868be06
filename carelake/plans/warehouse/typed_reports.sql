-- Every raw report row, repeats included, with its converted values beside the raw ones.
-- uses: number_pattern
SELECT *,
       try_strptime(regexp_extract(COLUMNS('^(.*)_dt$'), '^\d{8}$'), '%Y%m%d')::date AS '\1_date',
       try_cast(regexp_extract(age, number, 1) AS decimal(8, 2)) AS age_value,
       try_cast(regexp_extract(wt, number, 1) AS decimal(8, 2)) AS weight_value,
       (age_value / MAP {'800': 0.1, '801': 1, '802': 12, '803': 52, '804': 365}[age_cod])
           ::decimal(18, 6) AS age_years,
       MAP {'0': 'U', '1': 'M', '2': 'F'}[sex] AS sex_label,
       ['physician', 'pharmacist', 'other health professional', 'lawyer',
        'consumer or non-health professional', 'other']
           [try_cast(regexp_extract(occp_cod, '^[1-6]$') AS integer)] AS occupation_label
FROM (SELECT *, (FROM number_pattern) AS number FROM raw_reports)
