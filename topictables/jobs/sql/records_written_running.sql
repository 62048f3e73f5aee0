SELECT snapshot_id, table_name, table_id, committed_at, added_records,
       (sum(added_records) OVER (PARTITION BY table_name ORDER BY snapshot_id))::BIGINT AS table_total,
       (sum(added_records) OVER (PARTITION BY table_id ORDER BY snapshot_id))::BIGINT AS worker_total
FROM table_snapshots
