SELECT topic, kafka_partition, failed_offset,
       any_value(reason) FILTER (kafka_offset = failed_offset) AS reason,
       count(*) FILTER (NOT blocked AND record_value IS NOT NULL) AS n_decoded,
       count(*) FILTER (NOT blocked AND record_value IS NULL) AS n_tombstones,
       count(*) FILTER (blocked) AS n_blocked
FROM (SELECT *, min(kafka_offset) FILTER (reason NOT IN ('null_value', 'null_order_id'))
                    OVER (PARTITION BY topic, kafka_partition) AS failed_offset,
             coalesce(kafka_offset >= failed_offset, false) AS blocked
      FROM decoded_records)
GROUP BY topic, kafka_partition, failed_offset
