SELECT snapshot_id, table_name, root_id, depth, total_records, snapshot_id IN (FROM current_snapshots) AS is_current
FROM ancestry
