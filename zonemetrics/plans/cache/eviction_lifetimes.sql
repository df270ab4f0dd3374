WITH records AS (SELECT DISTINCT * FROM ${timed_events} WHERE cache_key <> ''),
evictions AS (
    SELECT e.record_id, e.cache_key, e.epoch_s AS evicted_s, s.epoch_s AS stored_s
    FROM records e
    ASOF LEFT JOIN (FROM records WHERE kind = 'response') s ON s.cache_key = e.cache_key AND e.epoch_s >= s.epoch_s
    WHERE e.kind = 'eviction'
)
SELECT e.record_id, e.cache_key, evicted_s - stored_s AS lifetime_s,
       CASE WHEN stored_s IS NOT NULL THEN count(*) FILTER (kind = 'hit' AND epoch_s <= evicted_s) END AS hits_served,
       CASE WHEN stored_s IS NOT NULL
            THEN count(*) FILTER (kind IN ('hit', 'miss') AND epoch_s > evicted_s AND epoch_s < stored_s + 60) > 0
       END AS regretted
FROM evictions e
LEFT JOIN records r ON r.cache_key = e.cache_key AND epoch_s BETWEEN stored_s AND evicted_s + 60
GROUP BY e.record_id, e.cache_key, evicted_s, stored_s
