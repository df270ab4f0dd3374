SELECT window_start, row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, cache_key)::INT AS place,
       cache_key, count(*) AS lookups, count(*) FILTER (kind = 'miss') AS misses,
       count(*) / sum(count(*)) OVER (PARTITION BY window_start) AS lookup_share
FROM (SELECT *, to_timestamp(sec // 30 * 30 - unnest([0, 30])) AS window_start FROM ${timed_lookups})
GROUP BY window_start, cache_key QUALIFY place <= 5
