WITH keyed AS (SELECT DISTINCT * FROM topic_records WHERE record_key IS NOT NULL),
main AS (
    SELECT topic, record_key, first(kafka_partition ORDER BY n DESC, kafka_partition) AS main_partition
    FROM (SELECT topic, record_key, kafka_partition, count(*) AS n FROM keyed GROUP BY ALL)
    GROUP BY ALL)
SELECT topic, record_key, count(DISTINCT kafka_partition) AS n_partitions, count(*) AS n_records, main_partition,
       count(*) FILTER (kafka_partition <> main_partition) AS n_elsewhere,
       min(record_ts) FILTER (kafka_partition <> main_partition) AS first_stray_ts
FROM keyed JOIN main USING (topic, record_key)
GROUP BY ALL
HAVING n_partitions > 1
