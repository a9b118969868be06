-- Every report on a readable API page, as source columns.
WITH reports AS (
    SELECT page_path, fetched_at, record_no, v: [
        report ->> '$.safetyreportid', NULL, report ->> '$.safetyreportversion', NULL, NULL,
        report ->> '$.transmissiondate', NULL, report ->> '$.receivedate',
        report ->> '$.reporttype', report ->> '$.companynumb',
        report ->> '$.sender.senderorganization', report ->> '$.patient.patientonsetage',
        report ->> '$.patient.patientonsetageunit', NULL, report ->> '$.patient.patientsex',
        report ->> '$.patient.patientweight', report ->> '$.patient.patientweightunit',
        report ->> '$.receiptdate', NULL, report ->> '$.primarysource.qualification',
        report ->> '$.primarysource.reportercountry', report ->> '$.occurcountry']
    FROM report_pages,
         unnest(json_extract(try_cast(body AS json), '$.results[*]'))
             WITH ORDINALITY AS results (report, record_no)
)
SELECT v[1] AS primaryid, v[2] AS caseid, v[3] AS caseversion, v[4] AS i_f_cod, v[5] AS event_dt,
       v[6] AS mfr_dt, v[7] AS init_fda_dt, v[8] AS fda_dt, v[9] AS rept_cod, v[10] AS mfr_num,
       v[11] AS mfr_sndr, v[12] AS age, v[13] AS age_cod, v[14] AS age_grp, v[15] AS sex,
       v[16] AS wt, v[17] AS wt_cod, v[18] AS rept_dt, v[19] AS to_mfr, v[20] AS occp_cod,
       v[21] AS reporter_country, v[22] AS occr_country,
       fetched_at, record_no, _source_file: page_path,
       _row_hash: md5(array_to_string([coalesce(value, 'None') FOR value IN v], '|'))
FROM reports
