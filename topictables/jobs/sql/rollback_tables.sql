WITH RECURSIVE restored AS (
    SELECT table_name, max(snapshot_id) AS snapshot_id
    FROM ancestry
    WHERE committed_at <= TIMESTAMPTZ '2025-03-10 00:00:00+00'
    GROUP BY table_name, root_id
    UNION ALL
    SELECT table_name, parent_id FROM restored JOIN ancestry USING (table_name, snapshot_id))
SELECT order_rows.* FROM order_rows JOIN restored USING (table_name, snapshot_id)
