WITH derived AS ${derived_events}
SELECT window_start, count(*) AS throughput, count(*) FILTER (kind = 'bad') AS bad,
       count(*) FILTER (kind = 'hit') AS hits, count(*) FILTER (kind = 'miss') AS misses,
       count(*) FILTER (kind = 'retry') AS retries, count(*) FILTER (kind = 'dlq') AS dlq,
       count(*) FILTER (kind = 'response') AS responses, hits / greatest(hits + misses, 1) AS hit_rate
FROM (SELECT kind, to_timestamp(epoch_us(ts) // 30000000 * 30 - unnest([0, 30])) AS window_start FROM derived)
GROUP BY window_start
