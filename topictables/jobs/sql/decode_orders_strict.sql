SELECT * FROM strict_orders
