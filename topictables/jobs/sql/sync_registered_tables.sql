SELECT table_id, table_name, count(*) FILTER (stored) AS n_drained, count(*) FILTER (NOT stored) AS n_rejected,
       if(failure IS NULL, 'running', 'error') AS status, failure AS error_text,
       any_value(records_written) + n_drained AS records_written
FROM table_registry LEFT JOIN (FROM pending_records WHERE active_turn = 1) USING (table_id)
LEFT JOIN unknown_topics USING (topic)
WHERE table_registry.status IN ('starting', 'running')
GROUP BY table_id, table_name, failure
