WITH waits AS (SELECT cache_key, answered_at AS ts, max(wait_s) AS wait_s FROM ${answered_sends} GROUP BY ALL)
SELECT record_id, cache_key, ts, coalesce((epoch_us(ts) - epoch_us(started_at)) / 1e6, 0) AS latency,
       CASE WHEN wait_s < 15 AND record_id = min(record_id) OVER (PARTITION BY cache_key, ts)
            THEN floor(wait_s / 5) ELSE 0 END::INT AS retry_count
FROM responses LEFT JOIN waits USING (cache_key, ts) WHERE cache_key <> ''
