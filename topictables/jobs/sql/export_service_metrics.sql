WITH flushes AS (SELECT * FROM table_snapshots WHERE isfinite(flush_seconds))
SELECT 'topictables_records_written_total' AS metric, table_name, NULL::VARCHAR AS le,
       sum(added_records)::DOUBLE AS value
FROM table_snapshots
GROUP BY table_name
UNION ALL
SELECT 'topictables_commit_latency_seconds_bucket', table_name, le, count(*) FILTER (flush_seconds <= le::DOUBLE)
FROM (SELECT *, unnest(['0.05', '0.1', '0.25', '0.5', '1.0', '2.5', '5.0', '10.0', '+Inf']) AS le FROM flushes)
GROUP BY table_name, le
UNION ALL
SELECT 'topictables_commit_latency_seconds_count', table_name, NULL, count(*) FROM flushes GROUP BY table_name
UNION ALL
SELECT 'topictables_commit_latency_seconds_sum', table_name, NULL, sum(flush_seconds) FROM flushes GROUP BY table_name
UNION ALL
SELECT 'topictables_active_workers', NULL, NULL, count(*) FROM live_workers WHERE status IN ('starting', 'running')
