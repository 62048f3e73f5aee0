SELECT table_id, coalesce(stored.topic, live.topic) AS topic,
       coalesce(stored.table_name, live.table_name) AS table_name,
       stored.status AS stored_status, live.status AS live_status,
       CASE WHEN stored.table_id IS NULL THEN 'stop'
            WHEN live.table_id IS NULL AND stored.status IN ('starting', 'running') THEN 'restart'
            ELSE 'none' END AS decision
FROM table_registry stored FULL JOIN live_workers live USING (table_id)
