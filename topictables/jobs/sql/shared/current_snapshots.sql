WITH RECURSIVE kept AS (
    SELECT max(snapshot_id) AS snapshot_id FROM ancestry GROUP BY root_id
    UNION ALL
    SELECT parent_id FROM kept JOIN ancestry USING (snapshot_id) WHERE parent_id IS NOT NULL)
SELECT * FROM kept
