SELECT version: batch_no, committed_at: max(delivered_at), operation: 'append',
       rows_added: count(*),
       total_rows: sum(count(*)) OVER (ORDER BY batch_no)::bigint,
       column_count: if(batch_no < 4, 5, 6)
FROM reaction_batches
GROUP BY batch_no
