SELECT topic, event_time::DATE AS event_date, status, count(*) AS n_rows, count(DISTINCT order_id) AS n_orders,
       sum(quantity)::BIGINT AS total_quantity,
       coalesce(sum(price) FILTER (isfinite(price) AND price > 0), 0) AS revenue
FROM strict_orders
GROUP BY ALL
