SELECT grain, to_timestamp(sec // length_s * length_s) AS period_start, service, count(*) AS throughput,
       count(*) FILTER (kind = 'hit') AS hits, count(*) FILTER (kind = 'miss') AS misses,
       count(*) FILTER (kind = 'retry') AS retries, count(*) FILTER (kind = 'dlq') AS dlq,
       count(*) FILTER (kind = 'response') AS responses, count(*) FILTER (kind = 'eviction') AS evictions,
       count(DISTINCT nullif(cache_key, '')) AS distinct_keys, hits / greatest(hits + misses, 1) AS hit_rate,
       retries / throughput AS retry_rate, dlq / throughput AS dlq_rate
FROM (SELECT *, unnest(['minute', 'hour', 'day']) AS grain, unnest([60, 3600, 86400]) AS length_s FROM ${timed_events})
GROUP BY grain, period_start, service
