-- The last value of each top-level field of each payload.
SELECT topic, kafka_partition, kafka_offset, record_ts, field.key AS field_name, field.type AS kind,
       field.value AS sent, field.value ->> '$' AS text
FROM json_records, json_each(body) AS field
QUALIFY row_number() OVER (PARTITION BY topic, kafka_partition, kafka_offset, field.key ORDER BY field.id DESC) = 1
