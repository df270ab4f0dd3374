-- First sends with the first response for their key at or after their start.
SELECT w.*, r.ts AS answered_at, (epoch_us(r.ts) - epoch_us(w.started_at)) / 1e6 AS wait_s
FROM work_items w ASOF LEFT JOIN responses r ON r.cache_key = w.cache_key AND w.started_at <= r.ts
WHERE coalesce(w.retry_count, 0) = 0
