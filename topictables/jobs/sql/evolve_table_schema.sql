SELECT topic, kafka_partition, kafka_offset, order_id, customer_id, product_id, quantity::BIGINT AS quantity, price,
       status, event_time, if(record_ts < TIMESTAMPTZ '2025-03-10 12:00:00+00', NULL, channel) AS channel
FROM decoded_records
WHERE reason IS NULL
