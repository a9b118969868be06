-- For DuckDB: every document against every benchmark item, by all of their five-word shingles.
WITH texts AS (
    SELECT 'document' AS kind, doc_id AS id, text FROM documents
    UNION
    SELECT 'item', item_id, text FROM benchmark
),
worded AS (
    SELECT kind, id, regexp_extract_all(lower(text), '[\pL\pM\pN]+') AS words FROM texts
),
shingled AS (
    SELECT DISTINCT kind, id, unnest(list_transform(
        range(1, greatest(len(words) - 3, 2)), lambda i: array_to_string(words[i:i + 4], ' ')
    )) AS shingle
    FROM worded
    WHERE len(words) > 0
),
items AS (
    SELECT id, shingle, count(*) OVER (PARTITION BY id) AS size FROM shingled WHERE kind = 'item'
),
matches AS (
    SELECT d.id AS doc_id, items.id AS item_id, count(*) / size AS containment
    FROM shingled AS d JOIN items USING (shingle)
    WHERE d.kind = 'document'
    GROUP BY d.id, items.id, size
    HAVING 5 * count(*) >= 4 * size
)
SELECT
    doc_id,
    count(containment) > 0 AS contaminated,
    count(containment) AS n_items,
    first(item_id ORDER BY containment DESC, item_id) AS item_id,
    max(containment) AS containment
FROM documents LEFT JOIN matches USING (doc_id)
GROUP BY doc_id
