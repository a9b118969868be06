-- uses: reports_by_quarter
SELECT report_year, report_quarter, report_count FROM reports_by_quarter
