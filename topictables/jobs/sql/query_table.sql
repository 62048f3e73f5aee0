SELECT table_name,
       (row_number() OVER (PARTITION BY table_name ORDER BY snapshot_id DESC, kafka_offset DESC, kafka_partition))::INT
           AS row_no,
       total_records, committed_rows.* EXCLUDE (table_name, committed_at)
FROM committed_rows
JOIN (SELECT table_name, sum(added_records)::BIGINT AS total_records FROM table_snapshots GROUP BY ALL)
    USING (table_name)
QUALIFY row_no <= 20
