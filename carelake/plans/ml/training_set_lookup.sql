-- uses: build_feature_table
FROM readmission_labels LEFT JOIN build_feature_table USING (patient_id)
