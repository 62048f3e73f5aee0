SELECT table_name, snapshot_id, kafka_partition, min(kafka_offset) AS first_offset,
       max(kafka_offset) + 1 AS next_offset,
       count(*) AS n_rows, next_offset - first_offset - n_rows AS n_skipped, count(*) FILTER (replayed) AS n_replayed,
       lag(next_offset) OVER (PARTITION BY table_name, kafka_partition ORDER BY snapshot_id) AS previous_next_offset
FROM (SELECT *, snapshot_id > min(snapshot_id) OVER (PARTITION BY table_name, kafka_partition, kafka_offset) AS replayed
      FROM order_rows)
GROUP BY table_name, snapshot_id, kafka_partition
