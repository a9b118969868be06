-- The loaded rows, without the time of the load.
-- uses: csv_records
WITH good AS (
    SELECT path, v: [fields[list_position(header, name)] FOR name IN [
        'primaryid', 'caseid', 'caseversion', 'i_f_cod', 'event_dt', 'mfr_dt', 'init_fda_dt',
        'fda_dt', 'rept_cod', 'mfr_num', 'mfr_sndr', 'age', 'age_cod', 'age_grp', 'sex', 'wt',
        'wt_cod', 'rept_dt', 'to_mfr', 'occp_cod', 'reporter_country', 'occr_country']]
    FROM csv_records
    WHERE folder = 'reports' AND field_count = expected_fields
)
SELECT v[1] AS primaryid, v[2] AS caseid, v[3] AS caseversion, v[4] AS i_f_cod, v[5] AS event_dt,
       v[6] AS mfr_dt, v[7] AS init_fda_dt, v[8] AS fda_dt, v[9] AS rept_cod, v[10] AS mfr_num,
       v[11] AS mfr_sndr, v[12] AS age, v[13] AS age_cod, v[14] AS age_grp, v[15] AS sex,
       v[16] AS wt, v[17] AS wt_cod, v[18] AS rept_dt, v[19] AS to_mfr, v[20] AS occp_cod,
       v[21] AS reporter_country, v[22] AS occr_country,
       _source_file: path,
       _row_hash: md5(array_to_string([coalesce(value, 'None') FOR value IN v], '|'))
FROM good
