SELECT * EXCLUDE (committed_at)
FROM committed_rows
WHERE committed_at <= TIMESTAMPTZ '2025-03-10 00:00:00+00'
WINDOW copies AS (PARTITION BY table_name, kafka_partition, kafka_offset)
QUALIFY min(committed_at) OVER copies > TIMESTAMPTZ '2025-03-08 00:00:00+00'
    AND snapshot_id = min(snapshot_id) OVER copies
