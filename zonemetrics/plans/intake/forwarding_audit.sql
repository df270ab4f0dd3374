WITH asked AS (
    SELECT request_id, count(*) AS n,
           count(q.cache_key) FILTER (r.ts IS NULL OR r.ts <= q.ts - INTERVAL 60 SECOND) AS missed
    FROM ${keyed_requests} q ASOF LEFT JOIN responses r ON r.cache_key = q.cache_key AND q.ts >= r.ts
    GROUP BY request_id
), sent AS (
    SELECT request.request_id AS request_id, count(*) AS n
    FROM work_items WHERE coalesce(retry_count, 0) = 0 GROUP BY ALL
)
SELECT request_id, coalesce(asked.n, 0) AS copies, coalesce(missed, 0) AS misses, coalesce(sent.n, 0) AS first_sends,
       if(first_sends < misses, 'not_forwarded', 'needless') AS problem
FROM asked FULL JOIN sent USING (request_id) WHERE request_id IS NOT NULL AND misses <> first_sends
