SELECT topic, kafka_partition, min(kafka_offset) AS first_offset, max(kafka_offset) + 1 AS next_offset,
       count(DISTINCT kafka_offset) AS n_records, count(*) - n_records AS n_redelivered,
       next_offset - first_offset - n_records AS n_unused
FROM topic_records
GROUP BY topic, kafka_partition
