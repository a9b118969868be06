SELECT unique_patients: count(DISTINCT patient),
       total_conditions: count(*),
       avg_per_patient: ((20 * total_conditions + unique_patients)
                         // nullif(2 * unique_patients, 0) * 0.1)::decimal(18, 1),
       still_active: sum((stop_dt IS NULL)::integer)::bigint
FROM raw_conditions
