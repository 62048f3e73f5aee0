SELECT topic, kafka_partition, kafka_offset, product_id, price, record_ts, window_start, stream_time, late_by_us
FROM timed_sales
WHERE late_by_us >= 0
