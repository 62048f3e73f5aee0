SELECT table_id, table_name, lenient_orders.* EXCLUDE (topic)
FROM table_registry JOIN lenient_orders USING (topic) LEFT JOIN saved_positions USING (table_id, topic, kafka_partition)
WHERE table_registry.status IN ('starting', 'running') AND kafka_offset >= coalesce(saved_offset, 0)
