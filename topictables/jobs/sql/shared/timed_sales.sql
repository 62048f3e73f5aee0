SELECT *, max(record_ts) OVER (PARTITION BY topic, kafka_partition ORDER BY kafka_offset) AS stream_time,
       epoch_us(stream_time) - epoch_us(window_start) - 60000000 AS late_by_us
FROM sales
