WITH records AS (
    SELECT table_name, kafka_partition, kafka_offset, count(*) AS copies, min(snapshot_id) AS earliest,
           max(snapshot_id) AS latest,
           count(DISTINCT (order_id, customer_id, product_id, quantity, price, status, event_time)) AS variants
    FROM order_rows
    GROUP BY ALL),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY table_name, kafka_partition ORDER BY kafka_offset)
            - row_number() OVER (PARTITION BY table_name, kafka_partition, copies > 1 ORDER BY kafka_offset) AS island
    FROM records)
SELECT table_name, kafka_partition, min(kafka_offset) AS first_offset, max(kafka_offset) AS last_offset,
       count(*) AS n_records, (sum(copies) - count(*))::BIGINT AS n_extra_rows, min(earliest) AS first_snapshot_id,
       max(latest) AS last_snapshot_id, count(*) FILTER (variants > 1) AS n_conflicts
FROM numbered
WHERE copies > 1
GROUP BY table_name, kafka_partition, island
