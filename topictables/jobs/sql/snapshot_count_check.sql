SELECT table_name, snapshot_id, added_records, count(kafka_offset) AS n_rows,
       CASE WHEN added_records IS NULL THEN 'uncommitted' WHEN added_records = n_rows THEN 'ok'
            WHEN n_rows = 0 THEN 'file_missing' ELSE 'count_differs' END AS verdict
FROM table_snapshots FULL JOIN order_rows USING (table_name, snapshot_id)
GROUP BY table_name, snapshot_id, added_records
