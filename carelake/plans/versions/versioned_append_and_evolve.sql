SELECT report_id, drug_name, reaction, event_date, age_years,
       serious_flag: if(batch_no >= 4, serious_flag, NULL)
FROM reaction_batches
