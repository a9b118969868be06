-- The rank-sum form of the area: tied values share their mean rank.
-- uses: training_set_lookup
WITH ranked AS (
    SELECT feature, readmitted,
           mean_rank: rank() OVER (PARTITION BY feature ORDER BY value)
                      + (count(*) OVER (PARTITION BY feature, value) - 1) / 2
    FROM (SELECT COLUMNS(* EXCLUDE (patient_id))::double FROM training_set_lookup)
    UNPIVOT (value FOR feature IN (COLUMNS(* EXCLUDE (readmitted))))
    WHERE readmitted IN (0, 1)
)
SELECT feature,
       positives: count(*) FILTER (readmitted = 1),
       negatives: count(*) FILTER (readmitted = 0),
       auc: (sum(mean_rank * readmitted) - positives * (positives + 1) / 2)
            / nullif(positives * negatives, 0)
FROM unnest(['age_at_study_end', 'comorbidity_score', 'total_condition_count',
             'distinct_condition_types', 'polypharmacy_flag', 'income_usd',
             'healthcare_expenses_usd', 'expense_to_income_ratio']) AS features (feature)
LEFT JOIN ranked USING (feature)
GROUP BY feature
