SELECT record_id, cache_key, request.request_id AS request_id, started_at,
       started_at + INTERVAL 15 SECOND AS dead_at, 3 AS retry_count, answered_at AS late_answer_at
FROM ${answered_sends} WHERE wait_s IS NULL OR wait_s >= 15
