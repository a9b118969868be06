SELECT row_number() OVER (ORDER BY n DESC, description NULLS LAST)::integer AS position, *
FROM (SELECT description, n: count(*) FROM raw_conditions GROUP BY ALL)
QUALIFY position <= 10
