SELECT table_name, le, count(*) FILTER (flush_seconds <= le::DOUBLE) AS bucket_count, count(*) AS n_flushes,
       sum(flush_seconds) AS sum_seconds
FROM (SELECT *, unnest(['0.05', '0.1', '0.25', '0.5', '1.0', '2.5', '5.0', '10.0', '+Inf']) AS le FROM table_snapshots)
WHERE isfinite(flush_seconds)
GROUP BY table_name, le
