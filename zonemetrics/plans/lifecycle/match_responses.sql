WITH arrivals AS (SELECT cache_key, ts, min(record_id) AS record_id FROM responses GROUP BY ALL)
SELECT w.record_id, w.cache_key, r.record_id AS response_record_id, r.ts AS answered_at,
       (epoch_us(r.ts) - epoch_us(w.started_at)) / 1e6 AS wait_s
FROM work_items w ASOF LEFT JOIN arrivals r ON r.cache_key = w.cache_key AND w.started_at <= r.ts
