FROM (SELECT record_id, n: count(*) FROM raw_payments GROUP BY ALL)
WHERE n > 1
ORDER BY n DESC, record_id NULLS LAST
LIMIT 10
