-- uses: typed_reports
WITH first_deliveries AS (
    SELECT DISTINCT ON (coalesce(primaryid, '')) *
    FROM typed_reports
    ORDER BY _loaded_at, _row_hash, primaryid, caseid, caseversion, i_f_cod, event_dt, mfr_dt,
             init_fda_dt, fda_dt, rept_cod, mfr_num, mfr_sndr, age, age_cod, age_grp, sex, wt,
             wt_cod, rept_dt, to_mfr, occp_cod, reporter_country, occr_country, _source_file
)
SELECT report_id: nullif(primaryid, ''), case_id: nullif(caseid, ''),
       case_version: nullif(caseversion, ''), initial_or_followup: nullif(i_f_cod, ''),
       report_type: nullif(rept_cod, ''), event_date, report_date: rept_date,
       fda_receive_date: fda_date, initial_fda_receive_date: init_fda_date,
       manufacturer_receive_date: mfr_date, patient_age_raw: age_value,
       age_unit: nullif(age_cod, ''), age_group: nullif(age_grp, ''), patient_age_years: age_years,
       patient_sex_raw: nullif(sex, ''), patient_sex: sex_label, patient_weight_raw: weight_value,
       weight_unit: nullif(wt_cod, ''), reporter_occupation_raw: nullif(occp_cod, ''),
       reporter_occupation: occupation_label, reporter_country: nullif(reporter_country, ''),
       manufacturer_sender: nullif(mfr_sndr, ''), manufacturer_report_number: nullif(mfr_num, ''),
       sent_to_manufacturer: nullif(to_mfr, ''), occurrence_country: nullif(occr_country, ''),
       _loaded_at, _source_file, _row_hash
FROM first_deliveries
