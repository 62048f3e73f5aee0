SELECT topic, kafka_partition, kafka_offset, record_ts, record_key, record_value, reason
FROM decoded_records
WHERE reason IS NOT NULL
