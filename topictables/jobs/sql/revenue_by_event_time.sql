SELECT topic, product_id, date_trunc('minute', event_time) AS window_start, count(*) AS n_records,
       sum(price) AS revenue,
       count(*) FILTER (moved) AS n_moved, coalesce(sum(price) FILTER (moved), 0) AS moved_revenue
FROM (SELECT * EXCLUDE (window_start), window_start <> date_trunc('minute', event_time) AS moved FROM sales)
WHERE event_time IS NOT NULL
GROUP BY ALL
