WITH followed AS (
    SELECT table_id, count(*) FILTER (stored) AS n_written
    FROM table_registry LEFT JOIN (FROM pending_records WHERE turn = 1) USING (table_id)
    WHERE status IN ('starting', 'running', 'stopping')
    GROUP BY table_id)
SELECT table_id, topic, table_name,
       CASE WHEN n_written IS NULL THEN status WHEN status = 'stopping' THEN 'stopped'
            WHEN failure IS NULL THEN 'running' ELSE 'error' END AS status,
       records_written + coalesce(n_written, 0) AS records_written,
       CASE WHEN n_written IS NULL THEN error_text WHEN status != 'stopping' THEN failure END AS error_text,
       created_at
FROM table_registry LEFT JOIN followed USING (table_id) LEFT JOIN unknown_topics USING (topic)
