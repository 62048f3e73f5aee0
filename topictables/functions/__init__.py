"""Column expressions for JSON, Avro, timestamps, monetary amounts, names and offset bitmaps."""
