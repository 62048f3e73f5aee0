SELECT topic, product_id, opens AS window_start, opens + INTERVAL 5 MINUTE AS window_end, count(*) AS n_records,
       sum(price) AS revenue
FROM (SELECT topic, product_id, price, window_start - to_minutes(unnest(range(5))) AS opens FROM sales)
GROUP BY ALL
