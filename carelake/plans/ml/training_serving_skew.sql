-- uses: build_feature_table
WITH sides AS (
    SELECT is_stored: true, * EXCLUDE (patient_id) FROM build_feature_table
    UNION ALL BY NAME
    SELECT is_stored: false, * EXCLUDE (request_id, requested_at),
           expense_to_income_ratio: healthcare_expenses_usd / nullif(income_usd + 1, 0)
    FROM (SELECT DISTINCT * FROM scoring_requests)
    UNION ALL BY NAME
    SELECT is_stored: true
),
melted AS (
    SELECT is_stored, feature, x: if(isfinite(number), number, NULL)
    FROM (SELECT is_stored, COLUMNS(* EXCLUDE (is_stored))::double FROM sides)
    UNPIVOT INCLUDE NULLS (number FOR feature IN (COLUMNS(* EXCLUDE (is_stored))))
),
gaps AS (
    SELECT *, gap: abs(
        count(x) FILTER (is_stored) OVER up_to / nullif(count(x) FILTER (is_stored) OVER whole, 0)
        - count(x) FILTER (NOT is_stored) OVER up_to
            / nullif(count(x) FILTER (NOT is_stored) OVER whole, 0))
    FROM melted
    WINDOW whole AS (PARTITION BY feature), up_to AS (PARTITION BY feature ORDER BY x)
)
SELECT feature,
       stored_count: count(x) FILTER (is_stored), request_count: count(x) FILTER (NOT is_stored),
       stored_mean: favg(x) FILTER (is_stored), request_mean: favg(x) FILTER (NOT is_stored),
       max_gap: max(gap)
FROM gaps
GROUP BY feature
