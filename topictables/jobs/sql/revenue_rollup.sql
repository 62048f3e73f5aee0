SELECT CASE grouping(table_name, event_date, product_id)
            WHEN 0 THEN 'product' WHEN 1 THEN 'day' WHEN 3 THEN 'table' ELSE 'all' END AS grain,
       table_name, event_date, product_id, count(*) AS n_records, sum(price) AS revenue,
       sum(if(status = 'PLACED', price, 0)) AS placed_revenue,
       sum(if(status = 'CANCELLED', price, 0)) AS cancelled_revenue
FROM (SELECT *, (event_time AT TIME ZONE 'UTC')::DATE AS event_date FROM first_copies)
WHERE product_id IS NOT NULL AND event_time IS NOT NULL AND isfinite(price) AND price > 0
GROUP BY ROLLUP (table_name, event_date, product_id)
HAVING n_records > 0
