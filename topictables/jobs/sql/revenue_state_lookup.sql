SELECT *, sum(revenue) OVER past_hour AS hour_revenue, (count(*) OVER past_hour)::INT AS hour_windows
FROM (SELECT topic, product_id, window_start, sum(price) AS revenue FROM timed_sales WHERE late_by_us < 0 GROUP BY ALL)
WINDOW past_hour AS (PARTITION BY topic, product_id ORDER BY epoch_ms(window_start)
                     RANGE BETWEEN 3540000 PRECEDING AND CURRENT ROW)
QUALIFY window_start = max(window_start) OVER (PARTITION BY topic, product_id)
