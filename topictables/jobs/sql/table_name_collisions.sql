SELECT topic, replace(replace(topic, '.', '_'), '-', '_') AS default_name,
       count(*) OVER (PARTITION BY default_name) AS n_same_name,
       count(*) OVER (PARTITION BY translate(default_name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'))
           AS n_same_folded,
       topic IN (SELECT topic FROM table_registry) AS is_registered
FROM (SELECT topic FROM topic_records UNION SELECT topic FROM table_registry)
