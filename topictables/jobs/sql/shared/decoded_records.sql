-- Each record once, with its order fields and the reason why the strict decoder rejects it, if any.
WITH texts AS (
    SELECT topic, kafka_partition, kafka_offset, list(field_name) AS names_sent,
           any_value(text) FILTER (field_name = 'order_id') AS order_id,
           any_value(text) FILTER (field_name = 'customer_id') AS customer_id,
           any_value(text) FILTER (field_name = 'product_id') AS product_id,
           any_value(text) FILTER (field_name = 'status') AS status,
           any_value(text) FILTER (field_name = 'quantity') AS quantity_text,
           any_value(text) FILTER (field_name = 'price') AS price_text,
           any_value(text) FILTER (field_name = 'event_time') AS time_text,
           any_value(kind) FILTER (field_name = 'event_time') AS time_kind,
           any_value(text) FILTER (field_name = 'channel' AND kind = 'VARCHAR') AS channel
    FROM json_fields
    GROUP BY ALL),
typed AS (
    SELECT *,
           CASE WHEN coalesce(quantity_text, '') = '' THEN 0
                WHEN regexp_full_match(quantity_text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                THEN TRY_CAST(trunc(TRY_CAST(quantity_text AS DOUBLE)) AS INT) END AS quantity,
           CASE WHEN coalesce(price_text, '') = '' THEN 0
                WHEN regexp_full_match(price_text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN|-?Infinity')
                THEN TRY_CAST(price_text AS DOUBLE) END AS price,
           regexp_extract(time_text,
                          '^(\d{4}-\d\d-\d\d[T ](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d)(?:(\.\d{1,6})\d*)?'
                          || '(Z|([+-])([01]\d|2[0-3]):([0-5]\d))?$',
                          ['whole', 'fraction', 'suffix', 'sign', 'hh', 'mm']) AS written,
           TRY_CAST(written['whole'] || written['fraction'] AS TIMESTAMP) AS wall
    FROM json_records LEFT JOIN texts USING (topic, kafka_partition, kafka_offset))
SELECT *,
       CASE WHEN year(wall) > 0 THEN make_timestamptz(epoch_us(wall)) END AS wall_time,
       make_timestamptz(epoch_us(wall_time) - 60000000 * coalesce(
           TRY_CAST(written.sign || '1' AS BIGINT) * (TRY_CAST(written.hh AS INT) * 60 + TRY_CAST(written.mm AS INT)),
           0)) AS event_time,
       CASE WHEN record_value IS NULL THEN 'null_value'
            WHEN regexp_full_match(record_value, '[ \t\r\n]*') THEN 'empty_value'
            WHEN body IS NULL THEN 'corrupt_json'
            WHEN quantity IS NULL THEN 'bad_quantity'
            WHEN price IS NULL THEN 'bad_price'
            WHEN order_id IS NULL THEN 'null_order_id' END AS reason
FROM typed
