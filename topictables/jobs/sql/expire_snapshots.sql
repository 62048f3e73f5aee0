WITH RECURSIVE
    judged AS (
        SELECT *, committed_at >= TIMESTAMPTZ '2025-03-08 00:00:00+00'
                  OR snapshot_id IN (SELECT max(snapshot_id) FROM ancestry GROUP BY root_id) AS is_kept
        FROM table_snapshots),
    needed AS (
        SELECT table_name, snapshot_id, parent_id FROM judged WHERE is_kept
        UNION
        SELECT parent.table_name, parent.snapshot_id, parent.parent_id
        FROM needed JOIN table_snapshots AS parent
          ON parent.table_name = needed.table_name AND parent.snapshot_id = needed.parent_id
         AND parent.snapshot_id < needed.snapshot_id),
    files AS (
        SELECT table_name, snapshot_id, file_bytes, count(*) AS n_rows,
               is_kept IS NOT NULL AND snapshot_id NOT IN (SELECT snapshot_id FROM needed) AS is_deleted
        FROM order_rows LEFT JOIN judged USING (table_name, snapshot_id)
        GROUP BY table_name, snapshot_id, file_bytes, is_kept)
SELECT table_name, n_kept, n_expired,
       count(*) FILTER (is_deleted) AS n_files_deleted,
       coalesce(sum(file_bytes) FILTER (is_deleted), 0)::BIGINT AS bytes_freed,
       coalesce(sum(n_rows) FILTER (NOT is_deleted), 0)::BIGINT AS n_rows_left
FROM (SELECT table_name, count(*) FILTER (is_kept) AS n_kept, count(*) FILTER (NOT is_kept) AS n_expired
      FROM judged
      GROUP BY ALL)
LEFT JOIN files USING (table_name)
GROUP BY ALL
