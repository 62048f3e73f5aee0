-- The topics of active registrations that have neither a record nor a saved position.
SELECT DISTINCT topic, 'the source has no such topic' AS failure
FROM table_registry ANTI JOIN topic_records USING (topic) ANTI JOIN offset_commits USING (topic)
WHERE status IN ('starting', 'running')
