SELECT table_id, topic, kafka_partition, commit_id, committed_at,
       lag(next_offset) OVER commits AS from_offset, next_offset AS to_offset,
       max(next_offset) OVER commits - next_offset AS n_offsets_to_reread
FROM offset_commits
WINDOW commits AS (PARTITION BY table_id, topic, kafka_partition ORDER BY commit_id)
QUALIFY to_offset < from_offset
