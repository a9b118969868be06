-- uses: training_set_lookup
SELECT patient_count: count(*),
       positives: count(*) FILTER (readmitted = 1),
       positive_rate: positives / nullif(patient_count, 0),
       train_positives: 4 * positives // 5,
       train_negatives: 4 * (patient_count - positives) // 5,
       test_rows: patient_count - train_positives - train_negatives,
       positive_weight: train_negatives / nullif(train_positives, 0)
FROM training_set_lookup
WHERE readmitted IN (0, 1) AND COLUMNS(*) IS NOT NULL
