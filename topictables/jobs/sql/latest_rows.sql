SELECT * EXCLUDE (committed_at),
       (row_number() OVER (PARTITION BY table_name ORDER BY snapshot_id DESC, kafka_offset DESC, kafka_partition))::INT
           AS row_no
FROM committed_rows
QUALIFY row_no <= 20
