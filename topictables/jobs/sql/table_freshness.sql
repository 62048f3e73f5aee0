WITH delays AS (
    SELECT table_name, (committed_at AT TIME ZONE 'UTC')::DATE AS commit_date,
           epoch_us(committed_at) - epoch_us(event_time) AS delay
    FROM committed_rows
    QUALIFY row_number() OVER (PARTITION BY table_name, kafka_partition, kafka_offset ORDER BY snapshot_id) = 1)
SELECT table_name, commit_date, count(*) AS n_records, count(*) FILTER (delay < 0) AS n_negative,
       list(delay ORDER BY delay)[(n_records * 50 + 99) // 100] AS p50_us,
       list(delay ORDER BY delay)[(n_records * 95 + 99) // 100] AS p95_us,
       list(delay ORDER BY delay)[(n_records * 99 + 99) // 100] AS p99_us,
       max(delay) AS max_us
FROM delays
WHERE delay IS NOT NULL
GROUP BY table_name, commit_date
