SELECT topic, kafka_partition, max(kafka_offset) + 1 AS next_offset, count(*) - count(reason) AS n_stored,
       count(reason) AS n_rejected
FROM decoded_records
WHERE topic = 'orders'
GROUP BY ALL
