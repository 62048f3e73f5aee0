WITH picked AS (
    SELECT topic, kafka_partition, kafka_offset,
           any_value(text) FILTER (field_name = 'order_id' AND kind = 'VARCHAR') AS order_id,
           any_value(text) FILTER (field_name = 'channel' AND kind = 'VARCHAR') AS channel,
           any_value(text = 'true') FILTER (field_name = 'gift' AND kind = 'BOOLEAN') AS gift,
           any_value(sent) FILTER (field_name = 'tags' AND kind = 'ARRAY') AS tag_list,
           any_value(sent) FILTER (field_name = 'shipping' AND kind = 'OBJECT') AS shipping
    FROM json_fields
    GROUP BY ALL)
SELECT topic, kafka_partition, kafka_offset, order_id, channel, gift,
       CASE WHEN list_has_all(['VARCHAR', 'NULL'], json_type(tag_list, '$[*]')) THEN tag_list ->> '$[*]' END AS tags,
       (SELECT last(if(type = 'VARCHAR', value ->> '$', NULL) ORDER BY id)
        FROM json_each(shipping) WHERE key = 'town') AS shipping_town,
       (SELECT last(if(type IN ('DOUBLE', 'BIGINT', 'UBIGINT'), TRY_CAST(value AS DOUBLE), NULL) ORDER BY id)
        FROM json_each(shipping) WHERE key = 'price') AS shipping_price
FROM json_records LEFT JOIN picked USING (topic, kafka_partition, kafka_offset)
WHERE body IS NOT NULL
