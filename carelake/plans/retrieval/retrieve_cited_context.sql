-- uses: similar_reports, report_documents
SELECT question_id, hit_count: count(report_id)::integer,
       context: coalesce(
           string_agg('[Report ' || report_id || '] ' || text, e'\n\n' ORDER BY position), ''),
       prompt: e'Context:\n' || context || e'\n\nQuestion: ' || question
FROM analyst_questions
LEFT JOIN similar_reports USING (question_id)
LEFT JOIN report_documents USING (report_id)
GROUP BY question_id, question
