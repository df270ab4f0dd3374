WITH changes AS (
    SELECT cache_key, epoch_s, bool_or(kind = 'eviction') AS evicted
    FROM ${timed_events} WHERE kind IN ('response', 'eviction') GROUP BY ALL
), explained AS (
    SELECT to_timestamp(m.sec // 3600 * 3600) AS hour_start,
           CASE WHEN evicted IS NULL THEN 'cold' WHEN evicted THEN 'evicted'
                WHEN m.epoch_s - c.epoch_s >= 60 THEN 'expired' ELSE 'unexplained' END AS cause
    FROM ${timed_lookups} m ASOF LEFT JOIN changes c ON c.cache_key = m.cache_key AND m.epoch_s >= c.epoch_s
    WHERE kind = 'miss'
)
SELECT hour_start, cause, count(*) AS misses, count(*) / sum(count(*)) OVER (PARTITION BY hour_start) AS miss_share
FROM explained GROUP BY hour_start, cause
