SELECT w.record_id AS send_record_id, r.record_id AS response_record_id, cache_key,
       coalesce(w.retry_count, 0) AS attempt, (epoch_us(r.ts) - epoch_us(w.ts)) / 1e6 AS round_trip_s
FROM work_items w JOIN responses r USING (cache_key, started_at)
WHERE coalesce(r.retry_count, 0) = attempt AND r.ts >= started_at AND r.ts < started_at + INTERVAL 15 SECOND
