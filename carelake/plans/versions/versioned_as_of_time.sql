-- uses: versioned_history
SELECT (SELECT max(version) FROM versioned_history WHERE committed_at <= '2024-10-14 12:00:00')
           AS version,
       report_id, drug_name, reaction, event_date, age_years,
       serious_flag: if(batch_no >= 4, serious_flag, NULL)
FROM reaction_batches
WHERE batch_no <= version
