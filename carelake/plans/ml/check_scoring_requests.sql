WITH requests AS (
    SELECT DISTINCT request_id, missing: [
        name FOR name IN ['age_at_study_end', 'comorbidity_score', 'total_condition_count',
                          'distinct_condition_types', 'polypharmacy_flag', 'income_usd',
                          'healthcare_expenses_usd']
        IF coalesce(isnan((to_json(request) ->> name)::double), true)]
    FROM scoring_requests AS request
)
SELECT missing_fields: coalesce(array_to_string(missing, ', '), ''),
       missing_count: len(missing)::integer,
       request_count: count(*)
FROM requests
GROUP BY ALL
