WITH polls AS (
    SELECT *, lag(status) OVER in_order IS DISTINCT FROM 'error' AS opens,
           lead(polled_at) OVER in_order AS following_at, lead(status) OVER in_order AS following_status
    FROM (SELECT DISTINCT * FROM worker_reports)
    WINDOW in_order AS (PARTITION BY table_id ORDER BY polled_at))
SELECT table_id, episode_no, min(polled_at) AS started_at, count(*) AS n_reports,
       first(error_text ORDER BY polled_at) AS error_text, last(following_at ORDER BY polled_at) AS ended_at,
       last(following_status ORDER BY polled_at) AS next_status, episode_no > 5 AS over_limit
FROM (SELECT *, (sum(opens::INT) OVER (PARTITION BY table_id ORDER BY polled_at))::INT AS episode_no
      FROM polls
      WHERE status = 'error')
GROUP BY table_id, episode_no
