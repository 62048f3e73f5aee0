SELECT table_name, snapshot_id, count(*) AS n_rows,
       min(event_time) AS min_event_time, max(event_time) AS max_event_time, n_rows - count(event_time) AS n_null_times,
       min(nullif(price, 'NaN')) AS min_price, max(nullif(price, 'NaN')) AS max_price,
       count(*) FILTER (isnan(price)) AS n_nan_prices,
       min(product_id) AS min_product_id, max(product_id) AS max_product_id,
       n_rows - count(product_id) AS n_null_products,
       coalesce(min_event_time < TIMESTAMPTZ '2025-03-09 00:00:00+00'
                AND max_event_time >= TIMESTAMPTZ '2025-03-08 00:00:00+00', false) AS must_read
FROM order_rows
GROUP BY table_name, snapshot_id
