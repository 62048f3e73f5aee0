SELECT topic, kafka_partition, kafka_offset, order_id, product_id, quantity, price,
       unit_price * quantity AS expected_price,
       if(unit_price IS NULL, 'unknown_product', 'wrong_price') AS finding
FROM strict_orders LEFT JOIN product_prices USING (product_id)
WHERE unit_price IS NULL OR NOT isfinite(price) OR abs(price - expected_price) > 0.005
