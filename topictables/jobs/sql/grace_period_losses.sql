SELECT topic, grace_seconds, count(*) AS n_records, sum(price) AS revenue,
       count(*) FILTER (late_by_us >= grace_seconds * 1000000::BIGINT) AS n_dropped,
       coalesce(sum(price) FILTER (late_by_us >= grace_seconds * 1000000::BIGINT), 0) AS dropped_revenue
FROM (SELECT *, unnest([0, 10, 60, 300, 3600]) AS grace_seconds FROM timed_sales)
GROUP BY topic, grace_seconds
