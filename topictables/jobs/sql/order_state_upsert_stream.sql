SELECT topic, order_id, customer_id, product_id, quantity, price, status, event_time, kafka_partition, kafka_offset,
       count(*) OVER (PARTITION BY topic, order_id) AS n_events
FROM decoded_records
WHERE reason IS NULL AND order_id <> ''
QUALIFY row_number() OVER (PARTITION BY topic, order_id
                           ORDER BY coalesce(event_time, record_ts) DESC, kafka_partition DESC, kafka_offset DESC) = 1
