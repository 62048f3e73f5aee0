SELECT topic, kafka_partition, kafka_offset, order_id, customer_id, product_id, quantity, price, status, event_time
FROM decoded_records
WHERE reason IS NULL
