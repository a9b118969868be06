-- uses: question_report_distances
SELECT question_id,
       row_number() OVER (PARTITION BY question_id ORDER BY distance, report_id)::integer
           AS position,
       report_id, distance
FROM question_report_distances
QUALIFY position <= 5
