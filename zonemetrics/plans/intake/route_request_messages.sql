WITH requests AS ${decoded_requests},
routed AS (
    SELECT record_id, ts, request_id,
           CASE WHEN if(op = 'Q5', given_bins IS NULL OR bins IS NOT NULL,
                        given_threshold IS NULL OR confidence_min IS NOT NULL) THEN cache_key END AS cache_key
    FROM ${keyed_requests}
)
SELECT q.record_id, request_id, q.cache_key,
       CASE WHEN q.cache_key IS NULL THEN 'bad'
            WHEN r.ts > q.ts - INTERVAL 60 SECOND THEN 'hit' ELSE 'miss' END AS status
FROM routed q ASOF LEFT JOIN responses r ON r.cache_key = q.cache_key AND q.ts >= r.ts
