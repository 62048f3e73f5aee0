WITH order_events AS (SELECT * FROM decoded_records WHERE reason IS NULL AND order_id <> ''),
placed AS (SELECT topic, order_id, min(record_ts) AS placed_ts FROM order_events WHERE status = 'PLACED' GROUP BY ALL)
SELECT placed.*, answer.record_ts AS answered_ts,
       coalesce(lower(answer.status),
                if((SELECT max(record_ts) FROM topic_records) > placed_ts + INTERVAL 15 MINUTE, 'overdue', 'waiting'))
           AS outcome
FROM placed
LEFT JOIN order_events answer
  ON answer.topic = placed.topic AND answer.order_id = placed.order_id AND answer.status IN ('CONFIRMED', 'CANCELLED')
 AND answer.record_ts BETWEEN placed_ts AND placed_ts + INTERVAL 15 MINUTE
QUALIFY row_number() OVER (PARTITION BY placed.topic, placed.order_id
                           ORDER BY answer.record_ts, answer.status <> 'CANCELLED') = 1
