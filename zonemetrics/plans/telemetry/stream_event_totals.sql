SELECT count(*) AS events, count(*) FILTER (kind = 'hit') AS hits, count(*) FILTER (kind = 'miss') AS misses,
       count(*) FILTER (kind = 'retry') AS retries, count(*) FILTER (kind = 'dlq') AS dlq
FROM metric_events
