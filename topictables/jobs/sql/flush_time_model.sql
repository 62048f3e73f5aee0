SELECT snapshot_id, added_records, flush_seconds, base_seconds, seconds_per_record,
       base_seconds + seconds_per_record * added_records AS expected_seconds,
       flush_seconds > 3 * expected_seconds AS is_slow
FROM (SELECT *, coalesce(covar_pop(flush_seconds, added_records) OVER () / nullif(var_pop(added_records) OVER (), 0), 0)
                    AS seconds_per_record,
             avg(flush_seconds) OVER () - seconds_per_record * avg(added_records) OVER () AS base_seconds
      FROM table_snapshots
      WHERE isfinite(flush_seconds))
