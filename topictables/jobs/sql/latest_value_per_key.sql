SELECT topic, kafka_partition, record_key, kafka_offset, record_ts, record_value, count(*) OVER versions AS n_versions
FROM (SELECT DISTINCT * FROM topic_records WHERE record_key IS NOT NULL)
WINDOW versions AS (PARTITION BY topic, kafka_partition, record_key)
QUALIFY kafka_offset = max(kafka_offset) OVER versions AND record_value IS NOT NULL
