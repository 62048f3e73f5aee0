SELECT table_name, kafka_partition, lag(kafka_offset) OVER in_order + 1 AS gap_start, kafka_offset AS gap_end,
       gap_end - gap_start AS n_missing, lag(snapshot_id) OVER in_order AS snapshot_before,
       snapshot_id AS snapshot_after
FROM first_copies
WINDOW in_order AS (PARTITION BY table_name, kafka_partition ORDER BY kafka_offset)
QUALIFY n_missing > 0
