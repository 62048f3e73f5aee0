WITH purchases AS (
    SELECT *, coalesce(record_ts > lag(record_ts) OVER (PARTITION BY topic, customer_id ORDER BY record_ts)
                                   + INTERVAL 30 MINUTE, true) AS opens
    FROM decoded_records
    WHERE reason IS NULL AND status = 'PLACED' AND customer_id IS NOT NULL)
SELECT topic, customer_id, min(record_ts) AS first_ts, max(record_ts) AS last_ts, count(*) AS n_records,
       count(DISTINCT order_id) AS n_orders, sum(if(isfinite(price) AND price > 0, price, 0)) AS amount
FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY topic, customer_id ORDER BY record_ts) AS session_no FROM purchases)
GROUP BY topic, customer_id, session_no
