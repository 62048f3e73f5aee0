SELECT table_name, (placed_at AT TIME ZONE 'UTC')::DATE AS placed_date, count(*) AS n_placed,
       count(*) FILTER (list_contains(statuses, 'CONFIRMED')) AS n_confirmed,
       count(*) FILTER (list_contains(statuses, 'SHIPPED')) AS n_shipped,
       count(*) FILTER (list_contains(statuses, 'DELIVERED')) AS n_delivered,
       count(*) FILTER (list_contains(statuses, 'CANCELLED')) AS n_cancelled,
       count(*) FILTER (NOT list_has_any(statuses, ['DELIVERED', 'CANCELLED'])) AS n_open
FROM (SELECT table_name, min(event_time) FILTER (status = 'PLACED') AS placed_at, list(status) AS statuses
      FROM first_copies
      WHERE order_id <> ''
      GROUP BY table_name, order_id)
WHERE placed_at IS NOT NULL
GROUP BY ALL
