SELECT topic, kafka_partition, kafka_offset, record_ts, event_time, product_id, price,
       date_trunc('minute', record_ts) AS window_start
FROM readable_orders
WHERE product_id IS NOT NULL AND isfinite(price) AND price > 0
