SELECT topic, product_id, window_start, revenue_cents, (count(*) OVER past_hour)::INT AS n_baseline,
       (sum(revenue_cents) OVER past_hour)::BIGINT AS baseline_cents
FROM (SELECT topic, product_id, window_start, round(sum(price::DECIMAL(28, 10)) * 100)::BIGINT AS revenue_cents
      FROM sales
      GROUP BY ALL)
WINDOW past_hour AS (PARTITION BY topic, product_id ORDER BY epoch_ms(window_start)
                     RANGE BETWEEN 3600000 PRECEDING AND 60000 PRECEDING)
QUALIFY n_baseline >= 5 AND revenue_cents * n_baseline > 3 * baseline_cents
