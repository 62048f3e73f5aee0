SELECT * EXCLUDE (committed_at) FROM committed_rows WHERE committed_at <= TIMESTAMPTZ '2025-03-08 00:00:00+00'
