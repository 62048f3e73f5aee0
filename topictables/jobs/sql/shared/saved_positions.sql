SELECT table_id, topic, kafka_partition, arg_max(next_offset, commit_id) AS saved_offset
FROM offset_commits
GROUP BY ALL
