SELECT table_name, kafka_partition, kafka_offset, violation, order_id
FROM first_copies,
     unnest([if(order_id <> '', NULL, 'missing_order_id'),
             if(customer_id <> '', NULL, 'missing_customer_id'),
             if(product_id <> '', NULL, 'missing_product_id'),
             if(event_time IS NOT NULL, NULL, 'missing_event_time'),
             if(status IN ('PLACED', 'CONFIRMED', 'SHIPPED', 'DELIVERED', 'CANCELLED'), NULL, 'bad_status'),
             if(quantity >= 1, NULL, 'bad_quantity'),
             if(isfinite(price) AND price > 0, NULL, 'bad_price')]) AS rules(violation)
WHERE violation IS NOT NULL
