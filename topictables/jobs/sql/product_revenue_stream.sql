SELECT product_id AS product, epoch_ms(window_start) AS window_start_ms,
       round(sum(price::DECIMAL(38, 10)), 2)::DOUBLE AS revenue_usd
FROM timed_sales
WHERE topic = 'orders' AND late_by_us < 0
GROUP BY ALL
