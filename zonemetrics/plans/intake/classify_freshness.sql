SELECT q.record_id, q.cache_key,
       CASE WHEN q.cache_key IS NULL THEN 'bad'
            WHEN r.ts > q.ts - INTERVAL 60 SECOND THEN 'hit' ELSE 'miss' END AS status,
       r.ts AS stored_at, (epoch_us(q.ts) - epoch_us(r.ts)) / 1e6 AS age_s
FROM ${keyed_requests} q ASOF LEFT JOIN responses r ON r.cache_key = q.cache_key AND q.ts >= r.ts
