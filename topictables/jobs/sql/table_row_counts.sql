SELECT table_name, count(snapshot_id) AS n_snapshots, coalesce(sum(added_records), 0)::BIGINT AS total_records,
       coalesce(sum(file_bytes), 0)::BIGINT AS total_bytes, max(snapshot_id) AS current_snapshot_id,
       arg_max(committed_at, snapshot_id) AS committed_at
FROM table_snapshots FULL JOIN (SELECT DISTINCT table_name FROM table_registry) USING (table_name)
GROUP BY ALL
