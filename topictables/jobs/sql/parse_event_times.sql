SELECT topic, kafka_partition, kafka_offset,
       CASE WHEN time_text IS NULL THEN 'missing'
            WHEN event_time IS NOT NULL THEN if(written.suffix = '', 'local', 'zoned')
            WHEN from_epoch IS NOT NULL THEN 'epoch_millis'
            ELSE 'invalid' END AS time_form,
       coalesce(event_time, from_epoch) AS event_time,
       coalesce(wall_time, from_epoch) AS wall_time
FROM (SELECT *, TRY_CAST(time_text AS BIGINT) AS millis,
             CASE WHEN time_kind IN ('BIGINT', 'UBIGINT') AND millis BETWEEN 0 AND 253402300799999
                  THEN make_timestamptz(millis * 1000) END AS from_epoch
      FROM decoded_records
      WHERE reason IS NULL)
