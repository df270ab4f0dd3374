WITH stores AS (FROM ${timed_events} WHERE kind = 'response'),
lifetimes AS (SELECT [15, 30, 60, 120, 300, 900] AS all_s),
aged AS (
    SELECT l.record_id, l.epoch_s - s.epoch_s AS age_s, unnest((FROM lifetimes)) AS ttl_s
    FROM ${timed_lookups} l ASOF LEFT JOIN stores s ON s.cache_key = l.cache_key AND l.epoch_s >= s.epoch_s
)
SELECT ttl_s, count(record_id) AS lookups, count(*) FILTER (age_s < ttl_s) AS fresh,
       fresh / greatest(lookups, 1) AS fresh_rate, avg(age_s) FILTER (age_s < ttl_s) AS avg_age_s
FROM (SELECT unnest(all_s) AS ttl_s FROM lifetimes) LEFT JOIN aged USING (ttl_s) GROUP BY ttl_s
