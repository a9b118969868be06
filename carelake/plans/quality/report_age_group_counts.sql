SELECT age_grp, n: count(*) FROM raw_reports GROUP BY ALL
