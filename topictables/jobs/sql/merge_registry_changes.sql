-- Applies each registration's changes one after the other. A null creation time means that there is no row.
WITH RECURSIVE changes AS (
    SELECT *, row_number() OVER (PARTITION BY table_id ORDER BY change_id) AS step
    FROM (SELECT DISTINCT * FROM registry_changes)
    WHERE op = 'delete'
       OR (status IN ('starting', 'running', 'stopping', 'stopped', 'error') AND records_written IS NOT NULL
           AND (op = 'update' OR (op = 'upsert' AND topic IS NOT NULL AND table_name IS NOT NULL)))),
states AS (
    SELECT 0::BIGINT AS step, table_id, topic, table_name, status, records_written, error_text, created_at
    FROM table_registry FULL JOIN (SELECT DISTINCT table_id FROM changes) USING (table_id)
    UNION ALL
    SELECT c.step, c.table_id, if(s.created_at IS NULL, c.topic, s.topic),
           if(s.created_at IS NULL, c.table_name, s.table_name), c.status, c.records_written, c.error_text,
           CASE c.op WHEN 'update' THEN s.created_at WHEN 'upsert' THEN coalesce(s.created_at, c.changed_at) END
    FROM states s JOIN changes c ON c.table_id = s.table_id AND c.step = s.step + 1)
SELECT * EXCLUDE (step)
FROM states
QUALIFY step = max(step) OVER (PARTITION BY table_id) AND created_at IS NOT NULL
