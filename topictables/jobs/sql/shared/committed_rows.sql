SELECT order_rows.*, committed_at FROM order_rows JOIN table_snapshots USING (table_name, snapshot_id)
