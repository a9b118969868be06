SELECT report_id, drug_name, reaction, event_date, age_years
FROM reaction_batches
WHERE batch_no <= 3
