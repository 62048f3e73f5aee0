SELECT table_name, product_id, time_bucket(INTERVAL 1 HOUR, event_time) AS window_start, count(*) AS n_records,
       sum(quantity)::BIGINT AS total_quantity, min(price) AS min_price, max(price) AS max_price,
       avg(price) AS avg_price,
       count(DISTINCT customer_id) AS n_customers,
       last(status ORDER BY event_time, kafka_partition, kafka_offset) AS last_status
FROM first_copies
WHERE product_id IS NOT NULL AND event_time IS NOT NULL AND isfinite(price) AND price > 0
GROUP BY ALL
