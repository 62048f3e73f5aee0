-- Each snapshot with its valid parent and what a walk down from its root adds up to.
WITH RECURSIVE linked AS (
    SELECT child.* REPLACE (parent.snapshot_id AS parent_id)
    FROM table_snapshots child
    LEFT JOIN table_snapshots parent
      ON parent.snapshot_id = child.parent_id AND parent.table_name = child.table_name
     AND parent.snapshot_id < child.snapshot_id),
walk AS (
    SELECT *, snapshot_id AS root_id, 0::BIGINT AS depth, added_records AS total_records
    FROM linked WHERE parent_id IS NULL
    UNION ALL
    SELECT linked.*, walk.root_id, walk.depth + 1, walk.total_records + linked.added_records
    FROM walk JOIN linked ON linked.parent_id = walk.snapshot_id)
SELECT * FROM walk
