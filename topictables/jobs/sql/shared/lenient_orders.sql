SELECT topic, kafka_partition, kafka_offset,
       if(list_contains(names_sent, 'order_id'), order_id, '') AS order_id,
       if(list_contains(names_sent, 'customer_id'), customer_id, '') AS customer_id,
       if(list_contains(names_sent, 'product_id'), product_id, '') AS product_id,
       quantity, price,
       if(list_contains(names_sent, 'status'), status, '') AS status,
       event_time
FROM decoded_records
WHERE (reason IS NULL OR reason = 'null_order_id')
  AND quantity_text IS DISTINCT FROM '' AND price_text IS DISTINCT FROM ''
