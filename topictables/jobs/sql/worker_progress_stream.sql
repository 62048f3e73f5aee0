SELECT table_id, count(*) AS n_reports, max(polled_at) AS last_polled_at, last(status ORDER BY polled_at) AS status,
       last(counter ORDER BY polled_at) AS records_written, last(error_text ORDER BY polled_at) AS error_text,
       count(*) FILTER (rise < 0) AS n_resets, coalesce(sum(if(rise < 0, counter, rise)), 0)::BIGINT AS rows_gained
FROM (SELECT *, counter - lag(counter) OVER (PARTITION BY table_id ORDER BY polled_at) AS rise
      FROM (SELECT DISTINCT * RENAME (records_written AS counter) FROM worker_reports))
GROUP BY table_id
