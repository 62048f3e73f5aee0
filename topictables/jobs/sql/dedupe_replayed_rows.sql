SELECT first_copies.*, n_copies
FROM first_copies
JOIN (SELECT table_name, kafka_partition, kafka_offset, count(*) AS n_copies FROM order_rows GROUP BY ALL)
USING (table_name, kafka_partition, kafka_offset)
