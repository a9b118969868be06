SELECT gender, race, n: count(*) FROM raw_patients GROUP BY ALL
