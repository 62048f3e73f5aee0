SELECT topic, hour_start,
       (row_number() OVER (PARTITION BY topic, hour_start ORDER BY revenue_cents DESC, product_id))::INT AS place,
       product_id, revenue_cents, n_records,
       (sum(revenue_cents) OVER (PARTITION BY topic, hour_start))::BIGINT AS hour_cents
FROM (SELECT topic, time_bucket(INTERVAL 1 HOUR, record_ts) AS hour_start, product_id, count(*) AS n_records,
             round(sum(price::DECIMAL(28, 10)) * 100)::BIGINT AS revenue_cents
      FROM sales
      GROUP BY ALL)
QUALIFY place <= 5
