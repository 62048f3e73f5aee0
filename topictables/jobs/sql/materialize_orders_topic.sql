SELECT order_id, customer_id, product_id, quantity, price, status, event_time, kafka_offset, kafka_partition
FROM strict_orders
WHERE topic = 'orders'
