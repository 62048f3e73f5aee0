WITH moves AS (
    SELECT table_name, lag(status) OVER life AS from_status, status AS to_status,
           (epoch_us(event_time) - epoch_us(lag(event_time) OVER life)) / 1e6 AS seconds,
           step > lag(step) OVER life AS is_forward
    FROM (SELECT *, list_position(['PLACED', 'CONFIRMED', 'SHIPPED', 'DELIVERED', 'CANCELLED'], status) AS step
          FROM first_copies)
    WHERE order_id <> '' AND event_time IS NOT NULL AND step > 0
    WINDOW life AS (PARTITION BY table_name, order_id ORDER BY event_time, kafka_partition, kafka_offset))
SELECT table_name, from_status, to_status, count(*) AS n_transitions, avg(seconds) AS avg_seconds,
       max(seconds) AS max_seconds, is_forward
FROM moves
WHERE from_status IS NOT NULL
GROUP BY ALL
