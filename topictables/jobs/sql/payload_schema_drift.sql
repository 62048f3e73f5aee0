SELECT topic, field_name,
       CASE WHEN kind = 'VARCHAR' THEN 'string' WHEN kind IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN 'number'
            ELSE lower(kind) END AS json_type,
       count(*) AS n_records, min(record_ts) AS first_seen, max(record_ts) AS last_seen,
       field_name IN ('order_id', 'customer_id', 'product_id', 'quantity', 'price', 'status', 'event_time') AS is_known
FROM json_fields
GROUP BY ALL
