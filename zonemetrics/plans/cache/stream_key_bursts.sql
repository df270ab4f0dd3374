WITH seconds AS (
    SELECT cache_key, sec, count(*) AS lookups, count(*) FILTER (kind = 'miss') AS misses,
           sec - lag(sec) OVER (PARTITION BY cache_key ORDER BY sec) AS gap_s
    FROM ${timed_lookups} GROUP BY cache_key, sec
)
SELECT cache_key, to_timestamp(min(sec)) AS first_at, to_timestamp(max(sec)) AS last_at,
       sum(lookups)::BIGINT AS lookups, sum(misses)::BIGINT AS misses
FROM (SELECT *, count(*) FILTER (gap_s > 60) OVER (PARTITION BY cache_key ORDER BY sec) AS burst FROM seconds)
GROUP BY cache_key, burst
