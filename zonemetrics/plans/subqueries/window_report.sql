-- The sliding-window report of the enclosing statement's table "reported".
SELECT to_timestamp(start_s) AS window_start, to_timestamp(start_s + 60) AS window_end,
       count(*) AS throughput,
       count(*) FILTER (kind = 'hit') AS hits,
       count(*) FILTER (kind = 'miss') AS misses,
       count(*) FILTER (kind = 'retry') AS retries,
       count(*) FILTER (kind = 'dlq') AS dlq,
       count(*) FILTER (kind = 'response') AS responses,
       count(*) FILTER (kind = 'eviction') AS evictions,
       count(*) FILTER (kind = 'unknown') AS unknowns,
       avg(latency) AS avg_latency,
       quantile_disc(latency, 0.5) AS p50_latency,
       quantile_disc(latency, 0.95) AS p95_latency,
       max(latency) AS max_latency,
       avg(retry_count) AS avg_retry,
       max(retry_count) AS max_retry,
       hits / greatest(hits + misses, 1) AS hit_rate,
       misses / greatest(hits + misses, 1) AS miss_rate,
       retries / throughput AS retry_rate,
       dlq / throughput AS dlq_rate
FROM (SELECT *, floor(epoch_s / 30) * 30 - unnest([0, 30]) AS start_s FROM reported WHERE epoch_s IS NOT NULL)
GROUP BY start_s
