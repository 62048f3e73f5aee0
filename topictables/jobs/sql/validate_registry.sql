WITH checked AS (
    SELECT table_id, NULL::BIGINT AS change_id,
           [if(status NOT IN ('starting', 'running', 'stopping', 'stopped', 'error'), 'bad_status', NULL),
            if(topic = '', 'empty_topic', NULL),
            if(count(*) OVER (PARTITION BY topic) > 1, 'repeated_topic', NULL)] AS broken
    FROM table_registry
    UNION
    SELECT table_id, change_id,
           CASE WHEN op = 'delete' THEN []
                WHEN op NOT IN ('upsert', 'update') THEN ['bad_op']
                ELSE [if(status IN ('starting', 'running', 'stopping', 'stopped', 'error'), NULL, 'bad_status'),
                      if(records_written IS NULL, 'null_records_written', NULL),
                      if(op = 'upsert' AND topic IS NULL, 'null_topic', NULL),
                      if(op = 'upsert' AND table_name IS NULL, 'null_table_name', NULL)] END
    FROM registry_changes)
SELECT table_id, change_id, violation FROM checked, unnest(broken) AS rules(violation) WHERE violation IS NOT NULL
