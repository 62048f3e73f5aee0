SELECT table_id, topic, kafka_partition, commit_id, next_offset, committed_at,
       max(next_offset) OVER commits AS highest_offset, count(*) OVER commits AS n_commits
FROM offset_commits
WHERE table_id IN (SELECT table_id FROM table_registry)
WINDOW commits AS (PARTITION BY table_id, topic, kafka_partition)
QUALIFY commit_id = max(commit_id) OVER commits
