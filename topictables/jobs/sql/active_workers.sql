SELECT minute_start, count(*) AS n_workers, count(*) FILTER (last_status IN ('starting', 'running')) AS n_active,
       count(*) FILTER (last_status = 'error') AS n_failed
FROM (SELECT date_trunc('minute', polled_at) AS minute_start, table_id, arg_max(status, polled_at) AS last_status
      FROM worker_reports
      GROUP BY ALL)
GROUP BY minute_start
