WITH pairs AS (SELECT DISTINCT topic, table_name FROM table_registry),
in_topic AS (
    SELECT topic, table_name, kafka_partition, kafka_offset, reason,
           row(order_id, customer_id, product_id, quantity, price, status, event_time) AS sent
    FROM pairs JOIN decoded_records USING (topic)),
in_table AS (
    SELECT topic, table_name, kafka_partition, kafka_offset,
           row(order_id, customer_id, product_id, quantity, price, status, event_time) AS stored
    FROM pairs JOIN first_copies USING (table_name)),
positions AS (
    SELECT *, min(kafka_offset) FILTER (sent IS NOT NULL) OVER route AS topic_first,
           max(kafka_offset) FILTER (stored IS NOT NULL) OVER route AS table_last
    FROM in_topic FULL JOIN in_table USING (topic, table_name, kafka_partition, kafka_offset)
    WINDOW route AS (PARTITION BY topic, table_name, kafka_partition))
SELECT topic, table_name, kafka_partition,
       CASE WHEN sent IS NULL THEN if(topic_first < kafka_offset, 'orphan', 'expired')
            WHEN stored IS NOT NULL THEN if(reason IS NULL AND sent IS NOT DISTINCT FROM stored, 'ok', 'differs')
            WHEN reason IS NOT NULL THEN 'rejected'
            ELSE if(table_last > kafka_offset, 'missing', 'pending') END AS outcome,
       count(*) AS n_records, min(kafka_offset) AS min_offset, max(kafka_offset) AS max_offset
FROM positions
GROUP BY ALL
