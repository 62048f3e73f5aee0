WITH labelled AS (
    SELECT *, committed_at IS NOT NULL AND snapshot_id IN (FROM current_snapshots) AS reachable
    FROM order_rows LEFT JOIN table_snapshots USING (table_name, snapshot_id))
SELECT table_name, snapshot_id, if(committed_at IS NULL, 'uncommitted', 'rolled_back') AS reason, file_bytes,
       count(*) AS n_rows, count(*) FILTER (NOT kept_elsewhere) AS n_only_copies
FROM (SELECT *, bool_or(reachable) OVER (PARTITION BY table_name, kafka_partition, kafka_offset) AS kept_elsewhere
      FROM labelled)
WHERE NOT reachable
GROUP BY ALL
