WITH classed AS (
    SELECT q.cache_key, q.ts, coalesce(r.ts > q.ts - INTERVAL 60 SECOND, false) AS hit
    FROM ${keyed_requests} q ASOF LEFT JOIN responses r ON r.cache_key = q.cache_key AND q.ts >= r.ts
    WHERE q.cache_key IS NOT NULL
)
SELECT cache_key, count(*) FILTER (hit) AS hits, count(*) FILTER (NOT hit) AS misses,
       hits / count(*) AS hit_rate, max(ts) FILTER (NOT hit) AS last_miss_at
FROM classed GROUP BY cache_key
