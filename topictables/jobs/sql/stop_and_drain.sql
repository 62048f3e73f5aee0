SELECT table_id, table_name, count(*) FILTER (stored) AS n_drained, count(*) FILTER (NOT stored) AS n_rejected,
       'stopped' AS status, NULL::VARCHAR AS error_text, any_value(records_written) + n_drained AS records_written
FROM table_registry LEFT JOIN pending_records USING (table_id)
WHERE table_registry.status = 'stopping'
GROUP BY table_id, table_name
