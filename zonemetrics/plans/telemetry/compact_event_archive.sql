SELECT to_timestamp(floor(epoch_s)::BIGINT // 3600 * 3600) AS hour_start, count(*) AS rows_read,
       count(DISTINCT record_id) AS rows_kept, rows_read - rows_kept AS rows_dropped, max(ts) AS last_arrival
FROM metric_events GROUP BY hour_start
