SELECT *
FROM order_rows
QUALIFY snapshot_id = min(snapshot_id) OVER (PARTITION BY table_name, kafka_partition, kafka_offset)
