SELECT table_id, row_number() OVER (ORDER BY created_at DESC, table_id) AS list_position, stored.topic,
       stored.table_name,
       CASE WHEN live.table_id IS NOT NULL THEN live.status
            WHEN stored.status IN ('starting', 'running') THEN 'error' ELSE stored.status END AS status,
       coalesce(live.records_written, stored.records_written) AS records_written,
       CASE WHEN live.error_text <> '' THEN live.error_text
            WHEN live.table_id IS NULL AND stored.status IN ('starting', 'running')
            THEN 'worker not found in data plane'
            ELSE stored.error_text END AS error_text,
       created_at
FROM table_registry stored LEFT JOIN live_workers live USING (table_id)
