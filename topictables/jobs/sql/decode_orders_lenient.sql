SELECT * FROM lenient_orders
