SELECT topic, kafka_partition, kafka_offset, product_id AS product, epoch_ms(window_start) AS window_start_ms,
       row_number() OVER updates AS update_no, sum(price) OVER updates AS revenue,
       concat('{"product":', to_json(product_id), ',"window_start_ms":', window_start_ms, ',"revenue_usd":',
              round(sum(price::DECIMAL(38, 10)) OVER updates, 2), '}') AS record_value
FROM timed_sales
WHERE late_by_us < 0
WINDOW updates AS (PARTITION BY topic, product_id, window_start ORDER BY record_ts, kafka_partition, kafka_offset)
