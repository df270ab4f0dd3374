SELECT cache_key, count(*) FILTER (kind = 'hit') AS hits, count(*) FILTER (kind = 'miss') AS misses,
       hits / count(*) AS hit_rate, row_number() OVER popularity AS place,
       sum(count(*)) OVER popularity / sum(count(*)) OVER () AS cumulative_share
FROM metric_events WHERE kind IN ('hit', 'miss') AND cache_key <> ''
GROUP BY cache_key WINDOW popularity AS (ORDER BY count(*) DESC, cache_key)
