SELECT DISTINCT *
FROM topic_records
WINDOW so_far AS (PARTITION BY topic, kafka_partition ORDER BY kafka_offset)
QUALIFY max(record_ts) OVER so_far >= TIMESTAMPTZ '2025-03-10 06:00:00+00'
    AND max(record_ts) OVER so_far < TIMESTAMPTZ '2025-03-10 18:00:00+00'
