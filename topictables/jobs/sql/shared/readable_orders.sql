SELECT * FROM decoded_records WHERE reason IS NULL OR reason = 'null_order_id'
