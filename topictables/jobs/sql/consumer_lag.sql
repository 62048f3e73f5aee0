SELECT table_id, topic, kafka_partition, saved_offset, max(kafka_offset) + 1 AS end_offset,
       count(DISTINCT kafka_offset) FILTER (coalesce(kafka_offset >= saved_offset, true)) AS n_pending,
       min(record_ts) FILTER (coalesce(kafka_offset >= saved_offset, true)) AS oldest_pending_ts,
       CASE WHEN saved_offset IS NULL THEN 'new' WHEN saved_offset < min(kafka_offset) THEN 'expired'
            WHEN saved_offset = end_offset THEN 'caught_up' WHEN saved_offset > end_offset THEN 'ahead'
            ELSE 'behind' END AS lag_state
FROM table_registry JOIN topic_records USING (topic) LEFT JOIN saved_positions USING (table_id, topic, kafka_partition)
GROUP BY table_id, topic, kafka_partition, saved_offset
