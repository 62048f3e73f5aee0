SELECT topic, product_id, window_start, window_start + INTERVAL 1 MINUTE AS window_end, count(*) AS n_records,
       sum(price) AS revenue
FROM sales
GROUP BY ALL
