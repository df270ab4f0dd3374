SELECT window_start, count(*) AS responses, avg(latency) AS avg_latency,
       list(latency ORDER BY latency)[(50 * count(*) + 99) // 100] AS p50_latency,
       list(latency ORDER BY latency)[(95 * count(*) + 99) // 100] AS p95_latency,
       list(latency ORDER BY latency)[(99 * count(*) + 99) // 100] AS p99_latency,
       max(latency) AS max_latency, avg(retry_count) AS avg_retry, max(retry_count) AS max_retry
FROM (SELECT *, to_timestamp(sec // 30 * 30 - unnest([0, 30])) AS window_start FROM ${timed_events})
WHERE kind = 'response' AND latency IS NOT NULL GROUP BY window_start
