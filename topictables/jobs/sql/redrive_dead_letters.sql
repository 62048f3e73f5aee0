SELECT topic, reason, count(*) AS n_quarantined, count(retried.price) AS n_recovered,
       count(*) - count(retried.price) AS n_left
FROM decoded_records LEFT JOIN lenient_orders retried USING (topic, kafka_partition, kafka_offset)
WHERE reason IS NOT NULL
GROUP BY topic, reason
