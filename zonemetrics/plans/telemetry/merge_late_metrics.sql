SELECT to_timestamp(sec // 60 * 60) AS minute_start, service, count(*) AS events,
       count(*) FILTER (kind = 'hit') AS hits, count(*) FILTER (kind = 'miss') AS misses,
       count(*) FILTER (kind = 'response') AS responses, hits / greatest(hits + misses, 1) AS hit_rate,
       avg(latency) FILTER (kind = 'response') AS avg_latency, max(latency) FILTER (kind = 'response') AS max_latency,
       count(DISTINCT epoch_us(ts) // 10800000000)::INT AS loads
FROM ${timed_events} GROUP BY minute_start, service
