WITH served AS (
    SELECT q.record_id, q.cache_key, r.record_id AS response_record_id, r.started_at,
           coalesce(q.confidence_min, 0) AS asked_threshold
    FROM ${keyed_requests} q
    JOIN responses r ON r.cache_key = q.cache_key AND r.ts <= q.ts AND r.ts > q.ts - INTERVAL 60 SECOND
    QUALIFY row_number() OVER (PARTITION BY q.record_id ORDER BY r.ts DESC, r.record_id DESC) = 1
), origins AS (
    SELECT cache_key, started_at, first(coalesce(request.confidence_min, 0) ORDER BY record_id) AS served_threshold
    FROM work_items GROUP BY ALL
)
SELECT record_id, cache_key, response_record_id, asked_threshold, served_threshold
FROM served JOIN origins USING (cache_key, started_at) WHERE asked_threshold <> served_threshold
