-- uses: stg_reports
SELECT report_id, case_id, case_version, initial_or_followup,
       is_initial_report: initial_or_followup = 'I', report_type,
       COLUMNS('^(patient|age|weight|reporter)_'),
       manufacturer_sender, manufacturer_report_number, sent_to_manufacturer, COLUMNS('_date$'),
       report_year: year(report_date)::integer, report_quarter: quarter(report_date)::integer,
       occurrence_country, _loaded_at, _source_file
FROM stg_reports
WHERE report_id IS NOT NULL
