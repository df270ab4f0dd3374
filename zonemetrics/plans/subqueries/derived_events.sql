-- The metric events that the request and response logs imply.
WITH classed AS (
    SELECT q.cache_key, q.ts,
           CASE WHEN q.cache_key IS NULL THEN 'bad'
                WHEN r.ts > q.ts - INTERVAL 60 SECOND THEN 'hit' ELSE 'miss' END AS kind
    FROM ${keyed_requests} q ASOF LEFT JOIN responses r ON r.cache_key = q.cache_key AND q.ts >= r.ts
), missed AS (
    SELECT m.cache_key, m.ts, r.ts AS answered_at, least((epoch_us(r.ts) - epoch_us(m.ts)) // 5000000, 3) AS outlived
    FROM classed m ASOF LEFT JOIN responses r ON r.cache_key = m.cache_key AND m.ts <= r.ts
    WHERE kind = 'miss'
), timeouts AS (
    SELECT cache_key, ts + to_seconds(5 * attempt) AS due_at, attempt
    FROM (SELECT *, unnest([1, 2, 3]) AS attempt FROM missed) WHERE attempt <= outlived
), closed AS (
    SELECT cache_key, answered_at AS ts, max(outlived) AS outlived FROM missed GROUP BY ALL
)
SELECT ts, kind, cache_key, 0 AS retry_count, 0e0 AS latency FROM classed
UNION ALL SELECT due_at, 'retry', cache_key, attempt, 0 FROM timeouts
UNION ALL SELECT due_at, 'dlq', cache_key, attempt, 0 FROM timeouts WHERE attempt = 3
UNION ALL
SELECT ts, 'response', cache_key,
       if(outlived < 3 AND record_id = min(record_id) OVER (PARTITION BY cache_key, ts), outlived, 0)::INT,
       coalesce((epoch_us(ts) - epoch_us(started_at)) / 1e6, 0)
FROM responses LEFT JOIN closed USING (cache_key, ts) WHERE cache_key <> ''
