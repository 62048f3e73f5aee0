SELECT topic, kafka_partition, kafka_offset, record_key,
       first_value(kafka_partition) OVER sends AS original_partition,
       first_value(kafka_offset) OVER sends AS original_offset,
       epoch_us(record_ts) - epoch_us(first_value(record_ts) OVER sends) AS delay_us
FROM (SELECT DISTINCT * FROM topic_records WHERE record_value IS NOT NULL)
WINDOW sends AS (PARTITION BY topic, record_key, record_value ORDER BY record_ts, kafka_partition, kafka_offset)
QUALIFY row_number() OVER sends > 1
