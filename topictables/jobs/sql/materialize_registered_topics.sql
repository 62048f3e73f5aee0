SELECT DISTINCT table_name, strict_orders.*
FROM strict_orders JOIN table_registry USING (topic)
WHERE table_registry.status IN ('starting', 'running')
