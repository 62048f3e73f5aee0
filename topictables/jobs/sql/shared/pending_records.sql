-- For each registration, every record that it has yet to read and whether it can be stored.
-- Of registrations that share a table, the one whose `turn` is 1 takes the record: stops go before
-- active registrations, and in `active_turn` they take no part.
SELECT table_id, reason IS NULL AS stored,
       row_number() OVER (shared ORDER BY table_registry.status NOT IN ('starting', 'running'), table_id) AS active_turn,
       row_number() OVER (shared ORDER BY table_registry.status != 'stopping',
                          table_registry.status NOT IN ('starting', 'running'), table_id) AS turn
FROM table_registry JOIN decoded_records USING (topic)
LEFT JOIN saved_positions USING (table_id, topic, kafka_partition)
WHERE kafka_offset >= coalesce(saved_offset, 0)
WINDOW shared AS (PARTITION BY table_name, topic, kafka_partition, kafka_offset)
