-- By brute force: the distance of every question that has words to every report.
-- uses: report_documents
WITH questions AS (
    SELECT *, words: [lower(word) FOR word IN regexp_extract_all(question, '[A-Za-z0-9]+')],
           square: list_sum([n * n FOR n IN map_values(list_histogram(words))])
    FROM analyst_questions
), reports AS (
    SELECT *, words: [lower(word) FOR word IN regexp_extract_all(text, '[A-Za-z0-9]+')],
           square: list_sum([n * n FOR n IN map_values(list_histogram(words))])
    FROM report_documents
), products AS (
    SELECT question_id, report_id, product: count(*)
    FROM (SELECT question_id, word: unnest(words) FROM questions)
    JOIN (SELECT report_id, word: unnest(words) FROM reports) USING (word)
    GROUP BY ALL
)
SELECT question_id, report_id,
       distance: round(2 - 2 * coalesce(product, 0) / sqrt(q.square * r.square), 6),
       within_filters: (q.report_year IS NULL OR q.report_year = r.report_year)
           AND (q.report_quarter IS NULL OR q.report_quarter = r.report_quarter)
           AND (q.reporter_country IS NULL OR q.reporter_country = r.reporter_country)
FROM questions AS q
JOIN reports AS r ON len(q.words) > 0
LEFT JOIN products USING (question_id, report_id)
