WITH first_copies AS (
    SELECT DISTINCT ON (id) id: report ->> '$.safetyreportid', report
    FROM report_pages,
         unnest(json_extract(try_cast(body AS json), '$.results[*]'))
             WITH ORDINALITY AS results (report, record_no)
    WHERE id <> ''
    ORDER BY fetched_at, page_path, record_no
),
named AS (
    SELECT DISTINCT id, drug, reaction
    FROM first_copies,
         unnest(report ->> '$.patient.drug[*].product') AS drugs (drug),
         unnest(report ->> '$.patient.reaction[*].term') AS reactions (reaction)
    WHERE drug <> '' AND reaction <> ''
)
SELECT DISTINCT drug, reaction,
       pair_reports: count(*) OVER (PARTITION BY drug, reaction),
       drug_reports: count(DISTINCT id) OVER (PARTITION BY drug),
       reaction_reports: count(DISTINCT id) OVER (PARTITION BY reaction),
       reporting_ratio: pair_reports / drug_reports
           / (nullif(reaction_reports - pair_reports, 0) / (count(DISTINCT id) OVER () - drug_reports))
FROM named
